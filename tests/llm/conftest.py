import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark, data_root):
    """Documents with nulls, empty and repeated texts."""
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")


@pytest.fixture(scope="session")
def byte_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
