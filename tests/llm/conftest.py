"""Tokenizer and corpus fixtures shared by the corpus operator tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from paystrata.llm.queries import TOKENIZER
from paystrata.llm.tokens import resolve_tokenizer_path
from paystrata.sources.inputs import read_input_with_inferred_schema


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a whole text to token IDs directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, sample_dir: str) -> DataFrame:
    return read_input_with_inferred_schema(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_texts(sample_docs: DataFrame) -> dict[int, str]:
    return dict(sorted(sample_docs.select("doc_id", "text").collect()))
