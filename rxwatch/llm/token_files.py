"""Token files: documents as token ids in patched frame-of-reference blocks.

A token table is a folder of Parquet files, so it lives wherever Spark can
write. A row is a page of consecutive documents in ascending id order: their ids
and token counts, and their tokens in blocks of ``BLOCK`` ids. A block stores its
least id, the ids above it in as many bits as ``PERCENTILE`` of them need, and the
few larger ones in a list of exceptions; an index holds where every block starts.

Each document ends with ``END``. Null and empty texts are that one token. Rows
without an id come first; repeated ids are stored as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK = 256
PERCENTILE = 0.9
PAGE_TOKENS = 1 << 16
END = 0
CACHED_WORDS = 1_000_000
#: Texts split into words at once, and words encoded at once.
TEXTS, WORDS = 1024, 512
PAGE = "part int, page int, doc_ids array<long>, doc_tokens array<long>, first_token long, n_tokens long, blocks binary, block_starts binary"
#: A space before anything but white space always starts a token. In most texts each space is one.
TOKEN_START = r" ([^\s\v\x{85}\pZ])"
WIDE_SPACE = r" [\s\v\x{85}\pZ]"


class Encoder:
    """A byte-level BPE tokenizer that encodes each word, with the space before it, once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = ["\0", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(token)
        self.known: dict[str, bytes] = {}

    def encode_each(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def learn(self, words: list[str]) -> None:
        """Encode new words. Plain ones go in long runs, cut afterwards by the bytes that each token stands for."""
        plain = [w for w in words if w.split() == [w[1:]]]
        other = list(set(words).difference(plain))
        self.known.update(zip(other, self.encode_each(other), strict=True))
        runs = [plain[k : k + WORDS] for k in range(0, len(plain), WORDS)]
        for run, tokens in zip(runs, self.encode_each(["".join(r) for r in runs]), strict=True):
            ends = np.cumsum(self.token_bytes[np.frombuffer(tokens, "<u4")])
            stops = 4 * (np.searchsorted(ends, np.cumsum([len(w.encode()) for w in run])) + 1)
            self.known.update(zip(run, (tokens[a:b] for a, b in pairwise([0, *stops.tolist()])), strict=True))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of every text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = np.zeros(len(texts), bool)
        for part in self.whole:
            whole |= np.asarray(pc.match_substring(texts, part))
        out = np.empty(len(texts), object)
        if whole.any():
            out[whole] = self.encode_each(texts.filter(pa.array(whole)).to_pylist())
        if not whole.all():
            rest = texts.filter(pa.array(~whole))
            wide = pc.match_substring_regex(rest, WIDE_SPACE)
            marked = pc.replace_substring(rest, " ", "\0 ")
            if pc.any(wide).as_py():
                marked = pc.replace_with_mask(
                    marked, wide, pc.replace_substring_regex(rest.filter(wide), TOKEN_START, "\0 \\1"))
            words = pc.split_pattern(marked, "\0")
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self.learn([w for w in distinct if w not in self.known])
            tokens = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(coded.indices)
            _, starts, data = tokens.buffers()
            ends = np.frombuffer(starts, np.int64)[np.asarray(words.offsets)].tolist()
            data = memoryview(data)
            out[~whole] = [bytes(data[a:b]) for a, b in pairwise(ends)]
        return out.tolist()


ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, kept between its tasks."""
    key = zlib.crc32(definition.encode())
    if key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[key] = Encoder(definition)
    return ENCODERS[key]


def pack_blocks(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Blocks of ids (uint32) and the byte where each block starts (uint32).

    A block is: least id (4 bytes), width, number of exceptions, packed offsets,
    places of the exceptions (1 byte each), their offsets (4 bytes each). The last
    block is filled up with its last id.
    """
    if not len(ids):
        return b"", b""
    rows = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]).reshape(-1, BLOCK)
    least = rows.min(axis=1)
    over = rows - least[:, None]
    bits = np.ceil(np.log2(over + 1.0)).astype(np.uint8)
    rank = int(PERCENTILE * BLOCK)
    width = np.partition(bits, rank, axis=1)[:, rank]
    patched = bits > width[:, None]
    packed: list[bytes] = [b""] * len(rows)
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        offsets = np.where(patched[at], 0, over[at]).astype(">u4")
        flags = np.unpackbits(offsets.view(np.uint8), axis=1).reshape(len(at), BLOCK, 32)[:, :, 32 - int(w) :]
        for k, line in zip(at, np.packbits(flags.reshape(len(at), -1), axis=1), strict=True):
            packed[k] = line.tobytes()
    out = []
    for k, body in enumerate(packed):
        places = np.flatnonzero(patched[k])
        out.append(int(least[k]).to_bytes(4, "little") + bytes((int(width[k]), len(places))) + body
                   + places.astype(np.uint8).tobytes() + over[k][places].astype("<u4").tobytes())
    starts = np.cumsum([0, *map(len, out[:-1])]).astype("<u4")
    return b"".join(out), starts.tobytes()


def unpack_blocks(blocks: bytes, block_starts: bytes, n: int) -> np.ndarray:
    """The first ``n`` ids of packed blocks."""
    starts = np.frombuffer(block_starts, "<u4").astype(np.int64)
    data = np.frombuffer(blocks, np.uint8)
    out = np.zeros((len(starts), BLOCK), np.int64)
    width, patches = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        lines = data[(starts[at] + 6)[:, None] + np.arange(BLOCK // 8 * w)]
        flags = np.zeros((len(at), BLOCK, 32), np.uint8)
        flags[:, :, 32 - int(w) :] = np.unpackbits(lines, axis=1).reshape(len(at), BLOCK, w)
        out[at] = np.packbits(flags.reshape(len(at), -1), axis=1).view(">u4")
    for k in np.flatnonzero(patches):
        low, count = int(starts[k] + 6 + BLOCK // 8 * width[k]), int(patches[k])
        out[k][data[low : low + count]] = np.frombuffer(blocks, "<u4", count, low + count)
    least = data[starts[:, None] + np.arange(4)].astype(np.int64) @ (1 << 8 * np.arange(4))
    return (out + least[:, None]).reshape(-1)[:n].astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every text with the tokenizer and write the token table to the new folder ``path``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(definition.value).encode, TaskContext.get().partitionId()
        held: list[tuple[int | None, bytes]] = []
        first = size = page = 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(t for _, t in held), "<u4")
            blocks, starts = pack_blocks(ids)
            row = [part], [page], [[d for d, _ in held]], [[len(t) // 4 for _, t in held]], [first], [len(ids)], [blocks], [starts]
            kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)],
                                              names=[c.split()[0] for c in PAGE.split(", ")])

        end = END.to_bytes(4, "little")
        for batch in batches:
            for low in range(0, batch.num_rows, TEXTS):
                cut = batch.slice(low, TEXTS)
                for doc_id, tokens in zip(cut.column("doc_id").to_pylist(), encode(cut.column("text")), strict=True):
                    held.append((doc_id, tokens + end))
                    size += len(tokens) // 4 + 1
                    if size >= PAGE_TOKENS:
                        yield flush()
                        first, size, page, held = first + size, 0, page + 1, []
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pages, PAGE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: doc_id, start (tokens of all documents before it), n_tokens, ids."""
    stored = spark.read.parquet(path)
    ahead, starts = 0, []
    # One number per file of the table.
    for r in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        starts.append((r["part"], ahead))
        ahead += r["n"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = dict(starts)
        for batch in batches:
            for row in range(batch.num_rows):
                page = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack_blocks(page["blocks"], page["block_starts"], page["n_tokens"])
                ends = np.cumsum([0, *page["doc_tokens"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page["doc_ids"], pa.int64()), pa.array(ends[:-1] + page["first_token"] + before[page["part"]]),
                     pa.array(page["doc_tokens"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
