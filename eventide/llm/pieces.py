"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is normalised (a space before it, spaces as U+2581) and merged from single characters:
of all adjacent pairs that form a piece the one with the highest score goes first, the leftmost
on a tie. The pairs wait in an agenda ordered by that rule. Characters outside the vocabulary
become their UTF-8 bytes.

No piece holds U+2581 after another character, so merges never cross into the next run of
spaces: the text falls apart into words with their spaces, each of which is merged on its own.
A task merges the new words of an Arrow batch, checks them against the sentencepiece library
in one call, and looks them up from then on (the first half million of them).
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import load

SPACE = "▁"
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
HELD_UNITS = 500_000
SCANNED_CHARS = 100
SLICE_CHARS = 2_000_000


class PieceCodec:
    """Encodes and decodes texts with one merge-type SentencePiece model."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        self.library = SentencePieceProcessor(model_file=model_path)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that hold a space inside are not supported")
        scores = sorted({self.library.get_score(i) for i in self.ids.values()}, reverse=True)
        places = {score: place for place, score in enumerate(scores)}
        self.places = {p: places[self.library.get_score(i)] for p, i in self.ids.items()}
        self.bytes = {int(pieces[i][1:-1], 16): i for i in ids if self.library.is_byte(i)}
        self.end_id, self.unknown_id = self.library.eos_id(), self.library.unk_id()
        self.decimals = [str(i) for i in ids]
        self._known: dict[str, list[int]] = {}

    def merge(self, unit: str) -> list[int]:
        """Piece ids of one unit, merged pair by pair in order of score."""
        out: list[int] = []
        for symbol in self._scanned(unit) if len(unit) <= SCANNED_CHARS else self._queued(unit):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            elif self.bytes:
                out.extend(self.bytes[b] for b in symbol.encode())
            else:
                out.append(self.unknown_id)
        return out

    def _scanned(self, unit: str) -> list[str]:
        """Merged symbols; the agenda is a list of places that is searched for its least."""
        place, last = self.places.get, len(self.places)
        symbols = list(unit)
        agenda = [place(a + b, last) for a, b in zip(symbols, symbols[1:], strict=False)]
        while agenda and (best := min(agenda)) < last:
            i = agenda.index(best)
            symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = place(symbols[i - 1] + pair, last)
            if i < len(agenda):
                agenda[i] = place(pair + symbols[i + 1], last)
        return symbols

    def _queued(self, unit: str) -> list[str]:
        """The same for long units, with the agenda in a heap."""
        symbols, places, end = list(unit), self.places, len(unit)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(places[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
                  if pair in places]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if j >= end or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (new := pair + symbols[k]) in places:
                    heapq.heappush(agenda, (places[new], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in places:
                heapq.heappush(agenda, (places[new], h, new))
        return list(filter(None, symbols))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of each text, without marks of beginning or end."""
        split = [UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self._known))
        merged = list(map(self.merge, new))
        expected = self.library.encode([unit[1:] for unit in new], num_threads=1)
        if any(ids != own for unit, ids, own in zip(new, expected, merged, strict=True) if unit != SPACE):
            raise ValueError("encoding differs from the sentencepiece library")
        self._known.update(zip(new, merged, strict=True))
        known = self._known.__getitem__
        lists = [list(chain.from_iterable(map(known, units))) for units in split]
        for unit in new[max(0, HELD_UNITS + len(new) - len(self._known)):]:
            del self._known[unit]
        return lists

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, through the library."""
        return self.library.decode(ids)


class Encoder:
    """Encodes Arrow batches of (id, text); yields ids with the end id and the decoded text's hash."""

    def __init__(self, model_file: str, with_ids: bool) -> None:
        self.model_file, self.with_ids = model_file, with_ids

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(SparkFiles.get(self.model_file))
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            begin = 0
            while begin < batch.num_rows:
                end, chars, rows = begin, 0, []
                while end < batch.num_rows and (chars < SLICE_CHARS or end == begin):
                    rows.append(texts[end].as_py() or "")
                    chars, end = chars + len(rows[-1]), end + 1
                yield self._encoded(codec, keys.slice(begin, end - begin), rows)
                begin = end

    def _encoded(self, codec: PieceCodec, keys: pa.Array, texts: list[str]) -> pa.RecordBatch:
        lists = codec.encode(texts)
        counts, hashes, decoded = [], [], []
        for ids in lists:
            ids.append(codec.end_id)
            counts.append(len(ids))
            hashes.append(hashlib.sha256(" ".join(map(codec.decimals.__getitem__, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
        columns = {"id": keys, "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(hashes, pa.string()),
                   "decoded_sha256": pa.array(decoded, pa.string())}
        if self.with_ids:
            columns["token_ids"] = pa.array(lists, pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(columns)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Piece ids of each row's text, closed by the end id.

    Returns the id, ``n_tokens``, ``ids_sha256`` (hash of the decimal ids joined by one space),
    ``decoded_sha256`` (hash of the text decoded from them) and, unless switched off,
    ``token_ids``. The model file is sent to the executors.

    A null text counts as empty and has the end id only. One result per row, repeated or not, with
    or without an id. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    id_type = dict(docs.dtypes)[id_col]
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        Encoder(os.path.basename(model_path), with_ids),
        f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", token_ids array<int>" * with_ids)
    return out.withColumnRenamed("id", id_col)


def encoded_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents with the 32k merge vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(load(spark, data_dir, "documents"), model, with_ids=False)
