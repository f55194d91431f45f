import duckdb
import pytest
from tokenizers import Tokenizer

from shelfcast.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import tokenizer_path


@pytest.fixture(scope="session")
def library():
    """Load the Hugging Face reference tokenizer that the byte-level operators must match."""
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture
def sql(small):
    """Run DuckDB SQL over the corpus tables of the small sample."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{small}/{table_name}.parquet").create_view(
                table_name
            )
        yield lambda query: connection.sql(query).to_arrow_table()
