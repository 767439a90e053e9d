"""Byte-level BPE with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# The split pattern that the 50k rank files were trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A match of the pattern holds a space only at its start or among other white space, so a text
# can be cut before a single space between two word characters.
SAFE_CUT = re.compile(r"(?<=\w) (?=\w)")
PART_CHARS = 100_000
# A long run of white space. The library fails on those of about a million characters, as the pattern looks ahead from each of them.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"(?<![{SPACE}])[{SPACE}]{{10000,}}")


def default_rank_file() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Codec:
    """The encoding of a rank file's content, and one that takes a whole text as a single match of the split pattern."""

    def __init__(self, rank_lines: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.split = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("single match", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; control strings in it are ordinary text. Null is an empty text.

        The split pattern matches a run of white space whole at the end of a text, and else all but its last character,
        which goes with what follows.
        """
        text, at, found = text or "", 0, []
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += [self.split.encode_ordinary(part) for part in text_parts(text[at : run.start()])]
            found.append(self.whole.encode_ordinary(text[run.start() : end]))
            at = end
        found += [self.split.encode_ordinary(part) for part in text_parts(text[at:])]
        return np.concatenate([np.asarray(ids, np.uint32) for ids in found])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.split.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def codec_of(rank_lines: bytes) -> Codec:
    """The codec of a rank file's content, built once per worker process."""
    return Codec(rank_lines)


def text_parts(text: str) -> Iterator[str]:
    """The text in parts of about 100,000 characters that encode just as the whole does."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := SAFE_CUT.search(text, start + PART_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _columns(rank_lines, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(rank_lines.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [codec.encode(text.as_py()) for text in part.column("text")]
                columns = {name: part.column(name) for name in part.schema.names if with_ids or name != "text"}
                columns["n_tokens"] = pa.array([len(ids) for ids in rows], pa.int64())
                if with_ids:
                    columns["token_ids"] = pa.array(rows, pa.list_(pa.int32()))
                digest = [hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in rows]
                columns["ids_sha256"] = pa.array(digest, pa.string())
                decoded = [hashlib.sha256(codec.decode(ids)).hexdigest() for ids in rows]
                columns["decoded_sha256"] = pa.array(decoded, pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return encoded


def _ranks(docs: DataFrame, rank_file: str | None):
    with open(rank_file or default_rank_file(), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 digests of its token ids and of the bytes they decode to.

    `docs` needs doc_id and text; other columns are ignored. A null text counts as empty. The rank file (about 1 MB) is
    read once by the caller and broadcast.
    """
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(_columns(_ranks(docs, rank_file), False), f"doc_id long, {DIGESTS}")


def tokenized(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """`docs` with token_ids and the columns of `token_digests`; columns of those names are replaced."""
    added = ["n_tokens", "token_ids", "ids_sha256", "decoded_sha256"]
    rows = docs.drop(*added)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(
        _columns(_ranks(docs, rank_file), True), f"{schema}, n_tokens long, token_ids array<int>, ids_sha256 string, decoded_sha256 string"
    )
