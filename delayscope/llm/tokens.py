"""Encode whole texts with a given tokenizer file, and count their tokens.

Byte-level vocabularies split a text into words before they merge bytes, and a
single space between two other characters always begins a new word.  That makes
such spaces safe boundaries: the pieces between them can be encoded one by one.
A batch therefore encodes each distinct piece once, however long the texts are,
and adds up or strings together the results.  Other tokenizers (``.model``
files, files with a normalizer) encode whole texts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes that are encoded together.
BATCH_BYTES = 32 << 20
#: Distinct pieces that go to the tokenizer as one text.
PIECES_PER_CALL = 256

_encoders: dict[int, "Encoder"] = {}


class Encoded:
    """Token ids of a batch of texts, as references into the ids of distinct pieces."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, segments: np.ndarray, first: np.ndarray):
        self.ids, self.starts, self.lengths, self.segments, self.first = ids, starts, lengths, segments, first

    def counts(self) -> np.ndarray:
        """Number of tokens of each text."""
        total = np.concatenate([[0], np.cumsum(self.lengths[self.segments])])
        return total[self.first[1:]] - total[self.first[:-1]]

    def texts(self) -> Iterator[np.ndarray]:
        """The token ids of each text, in order; a few million ids are laid out at a time."""
        n, at = len(self.first) - 1, 0
        while at < n:
            to = max(at + 1, int(np.searchsorted(self.first, self.first[at] + (1 << 20), side="right")) - 1)
            to = min(to, n)
            part = self.segments[self.first[at] : self.first[to]]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            where = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.starts[part] - (ends - lengths), lengths)
            ids, bounds = self.ids[where], np.concatenate([[0], ends])[self.first[at : to + 1] - self.first[at]]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield ids[a:b]
            at = to


class Encoder:
    """A tokenizer built from the content of its file."""

    def __init__(self, content: bytes, is_model: bool):
        self.pieces = None
        if is_model:
            import sentencepiece

            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.size, self.wordwise = self.pieces.get_piece_size(), False
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        import json

        from tokenizers import Tokenizer

        about = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        split = about.get("pre_tokenizer") or {}
        self.wordwise = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not about.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in about["added_tokens"])
        )
        # The letter that byte-level vocabularies write for a space.
        self.opens = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opens[i] = token.startswith("Ġ")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        if self.pieces:
            return self.pieces.encode(texts, out_type=int, num_threads=1)
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode texts (null: empty) without begin, end or added special tokens."""
        texts = pc.fill_null(texts, "")
        if not self.wordwise or not len(texts):
            return _whole(self._ids(texts.to_pylist()) if len(texts) else [])
        split = pc.split_pattern(texts, " ")
        first = split.offsets.to_numpy().astype(np.int64)
        coded = split.values.dictionary_encode()
        words, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        opens_blank = np.fromiter((not w or w[0].isspace() for w in words), bool, len(words))
        ends_blank = np.fromiter((not w or w[-1].isspace() for w in words), bool, len(words))
        # A cut beside other white space is no boundary: such pieces stay with the one before.
        heads_text = np.zeros(len(which), dtype=bool)
        heads_text[first[:-1]] = True
        stays = np.zeros(len(which), dtype=bool)
        stays[1:] = ends_blank[which[:-1]] | opens_blank[which[1:]]
        stays &= ~heads_text
        heads = np.flatnonzero(~stays)
        ends = np.append(heads[1:], len(which))
        alone = (ends - heads == 1) & ~heads_text[heads] & ~ends_blank[which[heads]]
        # Distinct single words, many to a call; the opening space of each shows where it begins.
        used = np.unique(which[heads[alone]])
        ids, lengths = self._words([words[i] for i in used.tolist()])
        segment_of = np.zeros(len(words), dtype=np.int64)
        segment_of[used] = np.arange(len(used))
        segments = np.empty(len(heads), dtype=np.int64)
        segments[alone] = segment_of[which[heads[alone]]]
        # Openings of texts and pieces with other white space, as they are.
        others: dict[str, int] = {}
        for k in np.flatnonzero(~alone).tolist():
            a, b = int(heads[k]), int(ends[k])
            piece = " ".join([words[i] for i in which[a:b].tolist()])
            piece = piece if heads_text[a] else " " + piece
            segments[k] = len(used) + others.setdefault(piece, len(others))
        more = self._ids(list(others)) if others else []
        ids = np.concatenate([ids, *[np.array(x, dtype=np.uint32) for x in more]]) if more else ids
        lengths = np.concatenate([lengths, np.array([len(x) for x in more], dtype=np.int64)])
        return Encoded(ids, np.cumsum(lengths) - lengths, lengths, segments, np.searchsorted(heads, first))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, lengths = [], []
        for at in range(0, len(words), PIECES_PER_CALL * 64):
            groups = [words[i : i + PIECES_PER_CALL] for i in range(at, min(len(words), at + PIECES_PER_CALL * 64), PIECES_PER_CALL)]
            for group, ids in zip(groups, self._ids([" " + " ".join(g) for g in groups])):
                ids = np.array(ids, dtype=np.uint32)
                begins = np.flatnonzero(self.opens[ids])
                if len(begins) != len(group):
                    raise ValueError("the vocabulary does not mark the spaces before words")
                found.append(ids)
                lengths.append(np.diff(np.append(begins, len(ids))))
        if not found:
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        return np.concatenate(found), np.concatenate(lengths).astype(np.int64)


def _whole(ids: list[list[int]]) -> Encoded:
    lengths = np.array([len(x) for x in ids], dtype=np.int64)
    flat = np.concatenate([np.array(x, dtype=np.uint32) for x in ids]) if ids else np.zeros(0, dtype=np.uint32)
    return Encoded(flat, np.cumsum(lengths) - lengths, lengths, np.arange(len(ids)), np.arange(len(ids) + 1))


def read_tokenizer(path: str) -> tuple[bytes, bool]:
    """Content of a local tokenizer file, and whether it is a ``.model`` file."""
    with open(path, "rb") as file:
        return file.read(), path.endswith(".model")


def encoder(content: bytes, is_model: bool) -> Encoder:
    """The tokenizer of that content; a worker process builds it once."""
    key = zlib.crc32(content)
    if key not in _encoders:
        _encoders[key] = Encoder(content, is_model)
    return _encoders[key]


def balanced(batch: pa.RecordBatch, column: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about equal bytes of text, at most ``most`` unless one row has more."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    parts = max(1, -(-int(ends[-1]) // most)) if len(ends) else 0
    cuts = np.unique([0, *(np.searchsorted(ends, ends[-1] * k / parts) for k in range(1, parts)), len(ends)]) if parts else []
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(int(a), int(b - a))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: id, ``n_bytes``, ``n_tokens``.

    Null and empty texts have no bytes and no tokens.  Repeated rows are
    counted one by one, an empty table gives an empty result, and a null id
    stays null.  No begin, end or padding tokens are counted.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))  # one file, a few megabytes
    narrow = docs.select(id_column, text_column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(*shared.value)
        for whole in batches:
            for batch in balanced(whole, 1):
                sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
                counts = pa.array(coder.encode(batch.column(1)).counts(), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], names=[id_column, "n_bytes", "n_tokens"])

    fields = [narrow.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return narrow.mapInArrow(count, T.StructType(fields))
