import base64
import os
from pathlib import Path

import pytest
import tiktoken

from casemart.llm.queries import RANKS_FILE, TOKENIZER_FILE, tokenizer_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set.")


@pytest.fixture(scope="session")
def ranks_file(tokenizer_folder) -> str:
    return tokenizer_path(RANKS_FILE, tokenizer_folder)


@pytest.fixture(scope="session")
def tokenizer_file(tokenizer_folder) -> str:
    return tokenizer_path(TOKENIZER_FILE, tokenizer_folder)


@pytest.fixture(scope="session")
def tiktoken_encoding(ranks_file) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
