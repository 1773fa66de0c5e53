"""Token ids of a corpus in compressed, checksummed files, in the order of document ids.

A file is a Parquet file of blocks.  A block holds up to ``BLOCK_IDS`` ids of
consecutive documents, coded on their own, so that a damaged block costs only its
own ids and any block can be read without the others.  A document longer than a
block has its blocks to itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from labtrail.llm.bpe import PartEncoder, read_vocabulary
from labtrail.llm.range_coder import decode_blocks, encode_blocks, id_distribution
from labtrail.llm.text import id_columns, text_or_empty, with_null_ids

END_ID = 0
BLOCK_IDS = 4096
# Blocks that are coded side by side.
LANES = 2048

# entries: one per document or part of one: its number and start in the file, its id (or none), part, parts and ids.
ENTRY = "doc_no long, start long, doc_id long, no_id boolean, part int, parts int, n int"
BLOCKS = f"file int, vocabulary int, entries array<struct<{ENTRY.replace(' ', ':').replace(',:', ', ')}>>, n_ids int, crc long, data binary"


class LibraryEncoder(PartEncoder):
    """Encodes parts of texts with the ``tokenizers`` library."""

    max_recent = 100_000

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        super().__init__({t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()})
        # Byte-level vocabularies write a space as Ġ and a line break as Ċ.
        self.opens_part = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens_part[[i for token, i in self.tokenizer.get_vocab().items() if token[:1] in ("Ġ", "Ċ")]] = True

    def ids_of(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode_part(self, part: str) -> bytes:
        return self.ids_of(part).tobytes()

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Encode the parts as one text and cut its ids where a space or line break opens the next part.

        Every part starts with a space or line break.  Parts with more of them are encoded
        one by one, and so are all if the cuts don't fit the parts.
        """
        text = "".join(parts)
        if len(parts) < 2 or any(token in text for token in self.added):
            return super().encode_parts(parts)
        if text.count(" ") + text.count("\n") > len(parts):
            single = [p for p in parts if " " not in p[1:] and "\n" not in p[1:]]
            found = dict(zip(single, self.encode_parts(single)))
            return [found.get(p) or self.encode_part(p) for p in parts]
        ids = self.ids_of(text)
        cuts = (4 * np.flatnonzero(self.opens_part[ids])).tolist()
        if len(cuts) != len(parts):
            return super().encode_parts(parts)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> LibraryEncoder:
    """The vocabulary's encoder; a Python worker keeps it, with the parts it knows, from task to task."""
    return LibraryEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, end it with id 0 and write all ids to a new folder ``path``.

    Null texts count as empty and have only the end id.  Documents come in ascending
    order of their ids, null ids first; equal ids follow in any order.  An empty table
    gives a folder without documents.
    """
    vocabulary = read_vocabulary(docs, tokenizer_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(vocabulary.value)
        size = encoder.tokenizer.get_vocab_size()
        distribution = id_distribution(size)
        file = TaskContext.get().partitionId()
        doc_no, start = 0, 0
        entries: list[tuple] = []
        ids: list[np.ndarray] = []
        filled = 0
        ready: list[tuple[list[tuple], np.ndarray]] = []

        def blocks() -> pd.DataFrame:
            data = encode_blocks([x for _, x in ready], distribution)
            return pd.DataFrame(
                {
                    "file": file,
                    "vocabulary": size,
                    "entries": [e for e, _ in ready],
                    "n_ids": [len(x) for _, x in ready],
                    "crc": [zlib.crc32(x.astype("<u4").tobytes()) for _, x in ready],
                    "data": data,
                }
            )

        for batch in batches:
            for doc_id, no_id, text in zip(batch["doc_id"], batch["no_id"], batch["text"]):
                doc = np.append(np.frombuffer(encoder.encode(text), "<u4"), np.uint32(END_ID))
                parts = -(-len(doc) // BLOCK_IDS)
                for part in range(parts):
                    piece = doc[part * BLOCK_IDS : (part + 1) * BLOCK_IDS]
                    if filled and (parts > 1 or filled + len(piece) > BLOCK_IDS):
                        ready.append((entries, np.concatenate(ids)))
                        entries, ids, filled = [], [], 0
                    entries.append((doc_no, start, int(doc_id), bool(no_id), part, parts, len(piece)))
                    ids.append(piece)
                    filled += len(piece) if parts == 1 else BLOCK_IDS
                doc_no, start = doc_no + 1, start + len(doc)
                if len(ready) >= LANES:
                    yield blocks()
                    ready = []
        if ids:
            ready.append((entries, np.concatenate(ids)))
        if ready:
            yield blocks()

    texts = docs.select(*id_columns(id_col), text_or_empty(text_col).alias("text"))
    order = [F.desc("no_id"), "doc_id"]
    texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(encode, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit, with the end id.  Fails if a
    block does not match its checksum.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distribution = None
        for batch in batches:
            for first in range(0, len(batch), LANES):
                rows = batch.iloc[first : first + LANES]
                if distribution is None:
                    distribution = id_distribution(int(rows["vocabulary"].iloc[0]))
                out = []
                decoded = decode_blocks(list(rows["data"]), list(rows["n_ids"]), distribution)
                for file, entries, crc, ids in zip(rows["file"], rows["entries"], rows["crc"], decoded):
                    data = ids.astype("<u4").tobytes()
                    if zlib.crc32(data) != crc:
                        raise ValueError(f"a block of file {file} is damaged")
                    at = 0
                    for e in entries:
                        out.append((file, e["doc_no"], e["start"], e["doc_id"], e["no_id"], e["part"], e["parts"], e["n"], data[4 * at : 4 * (at + e["n"])]))
                        at += e["n"]
                yield pd.DataFrame(out, columns=["file", "doc_no", "start", "doc_id", "no_id", "part", "parts", "n", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each file: where its first document starts in the corpus.
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    of_parts = F.col("entries")[0]["parts"] > 1
    pieces = f"file int, {ENTRY}, ids binary"
    whole = blocks.where(~of_parts).mapInPandas(decode, pieces).select("file", "start", "doc_id", "no_id", "ids")
    # Only documents longer than a block are put together from their parts.
    joined = (
        blocks.where(of_parts)
        .mapInPandas(decode, pieces)
        .groupBy("file", "doc_no", "start", "doc_id", "no_id")
        .agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY part)").alias("ids"))
        .select("file", "start", "doc_id", "no_id", "ids")
    )
    return (
        with_null_ids(whole.unionByName(joined))
        .join(files, "file")
        .select(
            "doc_id",
            (F.col("offset") + F.col("start")).alias("start"),
            F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
            "ids",
        )
    )
