"""Byte-pair encoding and decoding with a published vocabulary.

Texts are cut at white space in groups of a few megabytes, and each distinct piece of
a group is encoded once.  Its new words are merged together: an index maps every pair of
adjoining symbols to all its positions in them.  Ranks that have positions are
applied in rising order, each at all its positions at once, and only the entries of
the symbols next to a merge are added.  A very long word takes no longer than many
short ones.

Normalising and splitting a piece follow the vocabulary file's own rules.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
# Merged words that a task remembers; with more, it starts afresh.
REMEMBERED = 200_000
# Bytes of text, or of token ids, that are handled together.
TOGETHER = 2_500_000
# For printable Latin letters, digits and signs these normalisers do no more than lower-case.
LATIN = "\u0250"  # the first character beyond
# Stands between the tokens of two pieces: no id, as those end in a zero byte.
PIECE_END = b"\xff" * 4
LOWERING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


class Encoder:
    """Encodes texts by the content of a vocabulary file: JSON, byte-level BPE with word ends."""

    def __init__(self, content: str):
        described = json.loads(content)
        model, ids = described["model"], described["model"]["vocab"]
        if (model["type"], model["unk_token"], model["dropout"], model["continuing_subword_prefix"]) != ("BPE", None, None, None):
            raise ValueError("only plain BPE vocabularies without an unknown token are supported")
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] or token["normalized"] for token in described["added_tokens"]):
            raise ValueError("added tokens must match as they are written")
        # Only the rules: the library's own copy of the vocabulary would take memory in each task.
        rules = Tokenizer.from_str(json.dumps(described | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}))
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        self.latin_words = None
        if (described["normalizer"] or {}).get("normalizers") == LOWERING:
            split = described["pre_tokenizer"]["pretokenizers"][0]
            self.latin_words = regex.compile(f"{split['pattern']['Regex']}| ")
            self.letters = {code: self.splitter.pre_tokenize_str(chr(code))[0][0] for code in range(161, ord(LATIN))}
        self.added = {token["content"]: np.int32(token["id"]).tobytes() for token in described["added_tokens"]}
        longest_first = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self.added_pattern = regex.compile(f"({'|'.join(longest_first)})" if self.added else "(?!)")
        self.gap = max(ids.values()) + 1  # stands between words and where a merge took a symbol
        end = model["end_of_word_suffix"] or ""
        letters = [token for token in ids if len(token) == 1]
        self.inner, self.last = (np.full(1 + max(map(ord, letters)), self.gap, np.int64) for _ in range(2))
        for letter in letters:
            self.inner[ord(letter)], self.last[ord(letter)] = ids[letter], ids[letter + end]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        if len({left + right for left, right in pairs}) < len(pairs):
            raise ValueError("two merges make the same token, so their ranks alone do not order them")
        self.merges = np.array([(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int64).reshape(-1, 3)
        keys = self.merges[:, 0] * (self.gap + 1) + self.merges[:, 1]
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str | bytes]:
        """The text's words in the vocabulary's alphabet, and added tokens as their ids."""
        found: list[str | bytes] = []
        for part in self.added_pattern.split(text):
            if part in self.added:
                found.append(self.added[part])
            elif part:
                normal = self.normalizer.normalize_str(part) if self.normalizer else part
                found += [word for word, _ in self.splitter.pre_tokenize_str(normal)]
        return found

    def merge(self, words: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each word, with all words merged together."""
        words = list(words)
        if not words:
            return {}
        ends = np.cumsum([len(word) + 1 for word in words])
        codes = np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), np.uint32)
        symbols = self.inner[codes]
        symbols[ends - 2] = self.last[codes[ends - 2]]
        symbols[ends - 1] = self.gap
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Adds the pairs that begin at these positions to the index."""
            pairs = symbols[at] * (self.gap + 1) + symbols[after[at]]
            near = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            has_rank = self.keys[near] == pairs
            ranks, at = self.ranks[near[has_rank]], at[has_rank]
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin < end:
                    rank = int(ranks[begin])
                    if rank not in places:
                        heapq.heappush(active, rank)
                    places[rank].append(at[begin:end])

        if len(self.keys):
            enter(np.flatnonzero(symbols != self.gap))
        while active:
            rank = heapq.heappop(active)
            left, right, made = self.merges[rank].tolist()
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[np.append(True, at[1:] != at[:-1])]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]  # earlier merges took the others
            if left == right and len(at) > 1:  # of a run of equal symbols, every second one begins a pair
                run = np.append(True, at[1:] != after[at[:-1]])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            taken = after[at]
            symbols[at], symbols[taken] = made, self.gap
            after[at] = after[taken]
            before[after[at]] = at
            enter(np.concatenate([at, before[at][symbols[before[at]] != self.gap]]))
        tokens = symbols[symbols != self.gap].astype(np.int32).tobytes()
        cuts = [0, *(4 * np.cumsum(symbols != self.gap)[ends - 1]).tolist()]
        return {word: tokens[begin:end] for word, begin, end in zip(words, cuts, cuts[1:])}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The token ids of each piece, which has no white space in it."""
        joined = " ".join(pieces)
        lowered, others = joined.lower().split(" "), {}
        has_added = self.added_pattern.search(joined)
        for at, (piece, lower) in enumerate(zip(pieces, lowered)):
            latin = self.latin_words and piece.isprintable() and (lower.isascii() or max(lower) < LATIN)
            if not latin or (has_added and self.added_pattern.search(piece)):
                others[at], lowered[at] = self.words(piece), ""
        words = (self.latin_words or regex.compile(" ")).findall(" ".join(lowered))
        written = {word: word if word.isascii() else word.translate(self.letters) for word in set(words) - {" "}}
        needed = {*written.values(), *(word for found in others.values() for word in found if isinstance(word, str))}
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known |= self.merge(needed - self.known.keys())
        ids = {word: self.known[form] for word, form in written.items()} | {" ": PIECE_END}
        tokens = b"".join(map(ids.__getitem__, words)).split(PIECE_END)[:len(pieces)]
        for at, found in others.items():
            tokens[at] = b"".join([word if isinstance(word, bytes) else self.known[word] for word in found])
        return tokens

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text, with each distinct piece encoded once."""
        pieces = pc.ascii_split_whitespace(texts)
        distinct = pieces.flatten().dictionary_encode()
        tokens = self.encode_pieces(distinct.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, tokens)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(tokens), np.int32)))
        placed = lists.take(distinct.indices)
        return pa.ListArray.from_arrays(placed.offsets.take(pieces.offsets), placed.values)


def groups(rows: pa.Array) -> Iterator[tuple[int, int]]:
    """Begin and end of each run of texts, or of lists of token ids, that are handled together."""
    lengths = pc.multiply(pc.list_value_length(rows), 4) if pa.types.is_list(rows.type) else pc.binary_length(rows)
    sizes = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1).tolist(), len(rows)]
    return ((begin, end) for begin, end in zip(cuts, cuts[1:]) if begin < end)


def read_vocabulary(folder: str | None, vocabulary: str) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """One row per document row: doc_id and ``tokens``, the ids of the whole text's tokens.

    The file is read from ``folder`` (default: the environment's TOKENIZER_DIR) and
    sent to the tasks; it has a few MB.  Its added tokens are found in texts, none
    are put around them, and texts are neither cut nor padded.  Null and empty
    texts have no tokens.  Repeated rows are encoded each by itself, and other columns
    are not read.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(folder, vocabulary))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(content.value)
        for batch in batches:
            for begin, end in groups(batch.column(1)):
                tokens = encoder.encode(pc.fill_null(batch.column(1).slice(begin, end - begin), ""))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), tokens], ["doc_id", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {id_type}, tokens array<int>")


def read_back(tokens: pa.ListArray, forms: pa.Array) -> pa.Array:
    """The forms of each list's ids, joined by single spaces; ids without a form are left out."""
    ids = tokens.flatten()
    known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(forms)))
    found = forms.take(pc.if_else(known, ids, None))
    ends = np.cumsum([0, *pc.list_value_length(tokens).fill_null(0).to_numpy()])
    before = np.append(0, np.cumsum(found.is_valid().to_numpy(zero_copy_only=False)))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(before[ends], pa.int32()), found.drop_null()), " ")


def read_in_groups(batches: Iterable[pa.Array], forms: pa.Array) -> Iterator[pa.Array]:
    """The texts of all lists of ids, a few megabytes at a time however large the batches are."""
    for tokens in batches:
        for begin, end in groups(tokens):
            yield read_back(tokens.slice(begin, end - begin), forms)


def decode(encoded: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """Adds ``decoded``: the tokens' written forms, added tokens among them, joined by single spaces.

    This is how vocabularies without a decoder of their own are read back.  Ids that
    the vocabulary lacks are left out, and null or empty ``tokens`` give an empty text.
    """
    described = json.loads(read_vocabulary(folder, vocabulary))
    if described["decoder"]:
        raise ValueError("this vocabulary has a decoder of its own, which is not supported")
    named = {i: form for form, i in described["model"]["vocab"].items()} | {token["id"]: token["content"] for token in described["added_tokens"]}
    sent = encoded.sparkSession.sparkContext.broadcast([named.get(i) or None for i in range(max(named) + 1)])

    @F.arrow_udf("string")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return read_in_groups(batches, pa.array(sent.value, pa.string()))

    return encoded.withColumn("decoded", read("tokens"))
