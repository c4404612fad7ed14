import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from earshot.llm.tokens import Encoder


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that tokenizes a whole text and appends the end-of-text ID."""
    tokenizer = Tokenizer.from_file(Encoder.byte_bpe().path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Return a helper that captures the query plans of a function's result and Parquet writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def capture_plans(query_fn) -> str:
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", explain_and_write)
            query_fn().explain()
        return capsys.readouterr().out

    return capture_plans
