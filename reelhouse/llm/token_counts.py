"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model will see, since
merges cross section borders.  Here each text is encoded once; the byte lengths
of its tokens give every token's span, and the spans are joined to the sections
by binary search over the section borders.  A token that crosses a border is
given out by a stated rule:

* ``start``: to the section that holds its first byte;
* ``largest``: to the section that holds most of it, the earlier one on a tie;
* ``split``: to each section in proportion to the bytes it holds.

Under every rule the sections' counts add up to the document's tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from reelhouse.llm.texts import text_bytes

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RULES = ("start", "largest", "split")


def encoder(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """An encoder for a rank file's content, and each token's length in bytes."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, for adjoining tokens and adjoining sections given by their ends."""
    counts = np.zeros(len(section_ends))
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    whole = (first == last) | (rule == "start")
    np.add.at(counts, first[whole], 1)
    for token in np.flatnonzero(~whole):
        begin, end = starts[token], token_ends[token]
        parts = np.arange(first[token], last[token] + 1)
        edges = np.concatenate([[begin], np.minimum(section_ends[parts], end)])
        held = np.diff(edges)
        if rule == "largest":
            counts[parts[np.argmax(held)]] += 1
        else:
            counts[parts] += held / (end - begin)
    return counts


def line_ends(data: np.ndarray) -> np.ndarray:
    """Ends of a text's lines in bytes; a line holds its closing line break."""
    ends = np.flatnonzero(data == 10) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def count_section_tokens(docs: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY,
                         rule: str = "largest", ends: str | None = None) -> DataFrame:
    """One row per section of each document: doc_id, section, start, end, n_tokens.

    Sections are the text's lines, or, if ``ends`` names a column, the spans
    between the character offsets in that array, in rising order; what follows
    the last offset is one more section.  ``start`` and ``end`` are character offsets, and
    ``section`` counts from 0.  The rank file is read from ``folder`` (default:
    the environment's TOKENIZER_DIR) and sent to the tasks; it has under 1 MB.
    A null or empty text is one empty section without tokens.  Repeated rows are
    counted each by itself.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = encoder(ranks.value)
        for batch in batches:
            given = batch.column(2).to_pylist() if ends else [None] * batch.num_rows
            made = [section_rows(text or b"", offsets, encoding, lengths) for text, offsets in zip(text_bytes(batch.column(1)), given)]
            sizes = [len(x[0]) for x in made]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(made)), sizes)))
            columns = [np.concatenate([x[k] for x in made]) if made else np.zeros(0) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(c.astype(np.int64)) for c in columns[:3]), pa.array(columns[3].astype(float))],
                ["doc_id", "section", "start", "end", "n_tokens"])

    def section_rows(text: bytes, offsets: list[int] | None, encoding: tiktoken.Encoding,
                     lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        data = np.frombuffer(text, np.uint8)
        heads = np.flatnonzero((data & 0xC0) != 0x80)  # where each character begins
        if offsets is None:
            borders = line_ends(data)
        else:
            inner = sorted({x for x in offsets if x is not None and 0 < x < len(heads)})
            borders = np.append(heads[inner], len(data)).astype(np.int64)
        tokens = np.cumsum(lengths[encoding.encode_ordinary(text.decode())]) if text else np.zeros(0, np.int64)
        counts = attribute(tokens, borders, rule) if len(tokens) else np.zeros(len(borders))
        chars = np.searchsorted(heads, borders)
        return np.arange(len(borders)), np.concatenate([[0], chars[:-1]]), chars, counts

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *([ends] if ends else [])).mapInArrow(
        rows, f"doc_id {id_type}, section long, start long, end long, n_tokens double")
