"""Token files: documents as token ids in a compact binary form, in order of their ids or of a given column.

Texts are encoded with a given tokenizer. Ids are then replaced by their rank in the corpus, most frequent
first, so that most ranks fit into one byte. A rank takes one to four bytes; how many is told by two bits,
and the bits of four ranks fill a control byte. Control bytes and data bytes are kept apart, so a reader finds
the lengths of a whole run of ranks with one table lookup and never branches on single bytes.

A folder of token files holds two Parquet tables: ``ids``, the token id of each rank, and ``documents``, with
the columns ``position`` (the order of documents), ``doc_id``, ``n_tokens``, ``control`` and ``data``.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from fraudlens.llm.text_arrays import Pieces, Texts, _pieces, slices, texts_of
from fraudlens.session import job_dir

#: Appended to every document.
END_ID = 0
#: Text that is encoded at once. Equal pieces in it are encoded only once.
_AT_ONCE = 16 << 20

#: Kinds of bytes that decide where texts may be cut.
_SPACE, _ALNUM, _MARK, _LEAD, _MORE, _LATIN, _SIGN, _FEED = (1 << i for i in range(8))
_KINDS = np.zeros(256, np.uint8)
for _kind, _held in ((_SPACE, [*range(9, 14), 32]), (_ALNUM, [*range(48, 58), *range(65, 91), *range(97, 123)]),
                     (_MARK, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]),
                     (_LEAD, range(0xC3, 0xE0)), (_MORE, range(0x80, 0xC0)), (_LATIN, [0xC3]), (_SIGN, [0x97, 0xB7]), (_FEED, [10])):
    _KINDS[list(_held)] |= _kind

#: Bytes taken by the four ranks of each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def independent_pieces(texts: Texts) -> Pieces:
    """Cuts texts where a byte-level BPE tokenizer with the usual split pattern never joins two characters:
    before white space, around a single line feed, and between a letter or digit and a mark. Each piece then
    has the same tokens alone as in its text. Where a character beyond ASCII leaves doubt, there is no cut."""
    kinds, n = _KINDS[texts.data], len(texts.data)
    last, second = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    last[1:], second[2:] = kinds[:-1], kinds[:-2]
    # A character of two bytes from U+00C0 on is no white space; up to U+00FF it is a letter or one of two signs.
    solid = (last & (_ALNUM | _MARK) != 0) | (last & _MORE != 0) & (second & _LEAD != 0)
    letter = (last & _ALNUM != 0) | (last & (_MORE | _SIGN) == _MORE) & (second & _LATIN != 0)
    fed = np.zeros(n, bool)
    fed[1:] = solid[:-1]
    fed &= (last & _FEED != 0) & (kinds & (_ALNUM | _MARK | _LEAD) != 0)
    cut = (kinds & _SPACE != 0) & solid | (kinds & _MARK != 0) & letter | fed
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return _pieces(texts, np.ones(n, bool), starts, np.append(starts[1:], n)[: len(starts)])


#: Pieces that the split pattern of the tokenizer leaves whole.
_WHOLE = re.compile(" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-/:-@[-`{-~]+)")
#: Characters that stand for bytes in the vocabulary: visible ones for themselves, the others from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_AS_CHARS = {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}
#: Pieces whose tokens each Python worker remembers.
_REMEMBERED = 500_000


class Encoder:
    """Encodes texts with a tokenizer's model, each distinct piece of text once."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if _WHOLE.fullmatch(text):
            ids = [t.id for t in self.model.tokenize(piece.decode("latin-1").translate(_AS_CHARS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts with the end id after each, and the number of ids of each text."""
        pieces = independent_pieces(texts_of(column))
        codes, distinct = pieces.codes()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        known, found = self.known, []
        for piece in distinct.to_pylist():
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self._piece(piece)
            found.append(ids)
        ids = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4

        lengths = sizes[codes]
        counts = pieces.totals(lengths) + 1
        out = np.full(counts.sum(), END_ID, np.uint32)
        inner = np.ones(len(out), bool)
        inner[np.cumsum(counts) - 1] = False
        shift = (np.cumsum(sizes) - sizes)[codes] - (np.cumsum(lengths) - lengths)
        out[inner] = ids[np.arange(len(out) - len(counts)) + np.repeat(shift, lengths)]
        return out, counts


_encoder = functools.lru_cache(maxsize=1)(Encoder)


def encode(column: pa.Array, model: str) -> tuple[np.ndarray, np.ndarray]:
    return _encoder(model).encode(column)


def pack(ranks: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each document, whose ranks stand back to back."""
    lengths = 1 + (ranks >= 1 << 8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    controls = -(-counts // 4)
    slots = np.zeros(4 * controls.sum(), np.uint8)
    place = np.repeat(4 * (np.cumsum(controls) - controls) - (np.cumsum(counts) - counts), counts) + np.arange(len(ranks))
    slots[place] = lengths - 1
    control = (slots.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    ends = np.cumsum(lengths)
    data = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(4):
        longer = lengths > i
        data[(ends - lengths)[longer] + i] = ranks[longer] >> 8 * i & 255
    of_document = np.concatenate([[0], ends])[np.cumsum(np.concatenate([[0], counts]))]
    return _split(control, np.concatenate([[0], np.cumsum(controls)])), _split(data, of_document)


def _split(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    held, size = values.tobytes(), values.itemsize
    return [held[a * size : b * size] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def unpack(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranks that ``pack`` was given, from the control bytes and data bytes of its documents."""
    controls = -(-counts // 4)
    used = np.arange(4 * controls.sum()) - np.repeat(4 * (np.cumsum(controls) - controls), 4 * controls) < np.repeat(counts, 4 * controls)
    lengths = LENGTHS[control].reshape(-1)[used]
    starts = np.cumsum(lengths) - lengths
    ranks = np.zeros(len(lengths), np.uint32)
    for i in range(4):
        longer = lengths > i
        ranks[longer] |= data[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


def _bytes(column: pa.Array) -> np.ndarray:
    return texts_of(column.cast(pa.binary()).view(pa.string())).data


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, order: str = "doc_id") -> None:
    """Encodes the whole text of every document and writes the token files to ``folder``, a new folder on
    shared storage.

    Documents are sorted by the column ``order``, nulls first, and where it is equal by their ids and tokens. A null
    text counts as empty and leaves only the end id.
    """
    spark, model = documents.sparkSession, Path(tokenizer_path).read_text()
    vocabulary = Tokenizer.from_str(model).get_vocab_size()

    def ids_of(text: pa.Array) -> pa.Array:
        found = []
        for a, b in slices(text, _AT_ONCE):
            ids, counts = encode(text[a:b], model)
            found += _split(ids.astype("<u4" if vocabulary > 1 << 16 else "<u2"), np.concatenate([[0], np.cumsum(counts)]))
        return pa.array(found, pa.binary())

    kind = "<u4" if vocabulary > 1 << 16 else "<u2"
    encoded_path = job_dir(spark, "token-ids")
    (documents.select(F.col(order).alias("order"), "doc_id", F.arrow_udf(ids_of, BinaryType())("text").alias("ids"))
     .write.option("compression", "zstd").parquet(encoded_path))
    encoded = spark.read.parquet(encoded_path)

    def count(batches):
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(_bytes(batch["ids"]), kind), minlength=vocabulary)
        yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(total), "n": total[total > 0]})

    # One row per token of the vocabulary at most.
    counted = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ids = np.array([row.id for row in counted.orderBy(F.desc("n"), "id").collect()], np.int64)
    ranks = np.zeros(vocabulary, np.int64)
    ranks[ids] = np.arange(len(ids))
    spark.createDataFrame(pa.table({"rank": np.arange(len(ids)), "id": ids})).coalesce(1).write.parquet(f"{folder}/ids")

    def packed(ids: pa.Array) -> pa.Array:
        counts = np.diff(texts_of(ids.view(pa.string())).offsets) // np.dtype(kind).itemsize
        control, data = pack(ranks[np.frombuffer(_bytes(ids), kind)], counts)
        return pa.StructArray.from_arrays([pa.array(control, pa.binary()), pa.array(data, pa.binary())], ["control", "data"])

    both = StructType([StructField("control", BinaryType()), StructField("data", BinaryType())])
    width = np.dtype(kind).itemsize
    (encoded.repartitionByRange("order").sortWithinPartitions("order", "doc_id", "ids")
     .select(F.monotonically_increasing_id().alias("position"), "doc_id", (F.octet_length("ids") / width).cast("long").alias("n_tokens"),
             F.arrow_udf(packed, both)("ids").alias("x"))
     .select("position", "doc_id", "n_tokens", "x.*").write.option("compression", "zstd").parquet(f"{folder}/documents"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents from token files: ``doc_id``, ``start`` (the number of ids in all documents before it),
    ``n_tokens`` and ``ids``, the token ids as little-endian 32-bit integers."""
    ids = np.array([row.id for row in spark.read.parquet(f"{folder}/ids").orderBy("rank").collect()], "<u4")
    stored = spark.read.parquet(f"{folder}/documents")

    def unpacked(n_tokens: pa.Array, control: pa.Array, data: pa.Array) -> pa.Array:
        counts = n_tokens.to_numpy(zero_copy_only=False)
        return pa.array(_split(ids[unpack(_bytes(control), _bytes(data), counts)], np.concatenate([[0], np.cumsum(counts)])), pa.binary())

    # The upper bits of a position number the part of the table that the document was sorted in.
    part = F.shiftright("position", 33)
    parts = stored.groupBy(part.alias("part")).agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("position")) - F.col("n_tokens")
    starts = stored.select(part.alias("part"), "position", "n_tokens").withColumn("within", within).join(before, "part")
    return (stored.join(starts.select("position", (F.col("before") + F.col("within")).alias("start")), "position")
            .select("doc_id", "start", "n_tokens", F.arrow_udf(unpacked, BinaryType())("n_tokens", "control", "data").alias("ids")))
