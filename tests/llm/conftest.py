import pytest

from stallbook.session import settings


@pytest.fixture(scope="module")
def spark(spark):
    """Use fewer shuffle partitions for tiny corpora: each costs a Python task or a state store."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
