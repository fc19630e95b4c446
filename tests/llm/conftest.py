"""Use fewer shuffle partitions, since the test corpora have only a few hundred rows."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": "3"})
