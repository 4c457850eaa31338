import base64
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from tallyhouse.llm.byte_bpe import SPLIT_PATTERN
from tallyhouse.llm.queries import BYTE_RANKS_FILE, get_tokenizer_path


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    table = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="session")
def rank_file() -> str:
    return get_tokenizer_path(BYTE_RANKS_FILE)


@pytest.fixture(scope="session")
def plain_tiktoken(rank_file) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
