import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from paykiln.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from paykiln.llm.vocabulary import resolve_tokenizer_path

settings.register_profile("texts", deadline=None, derandomize=True, database=None)
settings.load_profile("texts")


@pytest.fixture(scope="session")
def byte_path() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_path() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(byte_path):
    """Return a reference encoder that maps a full text to token IDs using `tokenizers`."""
    tokenizer = Tokenizer.from_file(byte_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
