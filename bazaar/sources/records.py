"""Records of CSV files whose quoted values span lines, found by many tasks at once.

Whether a line break ends a record depends on all quotes before it, so a file
can't simply be cut at a line. Each task therefore first says of its block what
follows from either start: between records, or within a quoted value. Chaining
these short answers tells how every block starts. Then the tasks put the lines
of their blocks together, and the few records cut by a block's edge are joined.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.session import cut_lineage

# The rest of a quoted value with its closing quote; quotes within it are doubled.
QUOTED = re.compile(r'(?:[^"]++|"")*+"')
# A record or a part of one: its place, whether the record starts and ends in it, and its lines.
PIECES = "file string, block long, at long, starts boolean, ends boolean, text string"


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a line ends within a quoted value, if it starts within one or (not quoted) with a new record.

    As in the CSV reader, a quote opens a value only as its first character.
    """
    if '"' not in line:
        return quoted
    at = 0
    if not quoted:
        if line[0] == '"':
            at = 1
        else:
            at = line.find(',"') + 2
            if at == 1:
                return False
    while True:
        closed = QUOTED.match(line, at)
        if not closed:
            return True
        at = line.find(',"', closed.end()) + 2
        if at == 1:
            return False


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    for batch in batches:
        files, blocks, values = (batch.column(c).to_pylist() for c in ("file", "block", "value"))
        yield from zip(zip(files, blocks), values)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each block ends after either start."""
    for (file, block), lines in groupby(_lines(batches), key=lambda line: line[0]):
        after_record, after_quoted = False, True
        for _, line in lines:
            after_record, after_quoted = ends_quoted(line, after_record), ends_quoted(line, after_quoted)
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "after_record": after_record, "after_quoted": after_quoted}])


def _block_starts(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """The blocks that start within a quoted value; one short row for each block comes to the driver."""
    # Lines without quotes change nothing.
    ends = lines.where(F.contains("value", F.lit('"'))).mapInArrow(_block_ends, "file string, block long, after_record boolean, after_quoted boolean")
    changes = {(r["file"], r["block"]): r for r in ends.collect()}
    starts, before, quoted = {}, None, False
    for r in sorted(lines.select("file", "block").distinct().collect()):
        quoted = quoted and r["file"] == before
        starts[tuple(r)], before = quoted, r["file"]
        if tuple(r) in changes:
            quoted = changes[tuple(r)]["after_quoted" if quoted else "after_record"]
    return starts


def _pieces(starts: dict[tuple[str, int], bool], header: list[str]):
    """A function that joins the lines of blocks to records, or parts of them at a block's edges."""

    def of_block(file: str, block: int, lines: Iterator[str]) -> Iterator[dict]:
        quoted = starts[file, block]
        begun, held = not quoted, []
        if block == 0:
            found = next(csv.reader([next(lines).removesuffix("\r")]))
            if found != header:
                raise ValueError(f"{file}: header {found} differs from {header}")
        for at, line in enumerate(lines):
            held.append(line)
            quoted = ends_quoted(line, quoted)
            if not quoted:
                yield {"file": file, "block": block, "at": at, "starts": begun, "ends": True, "text": "\n".join(held).removesuffix("\r")}
                begun, held = True, []
        if held:
            yield {"file": file, "block": block, "at": at + 1, "starts": begun, "ends": False, "text": "\n".join(held)}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("starts", pa.bool_()), ("ends", pa.bool_()), ("text", pa.string())])
        for (file, block), lines in groupby(_lines(batches), key=lambda line: line[0]):
            held = []
            for piece in of_block(file, block, (line for _, line in lines)):
                held.append(piece)
                if len(held) == 10_000:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held = []
            yield pa.RecordBatch.from_pylist(held, schema)

    return pieces


def read_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Every record of a file or folder as one text, line breaks within values included; headers are left out.

    All files must have the given header. Blank lines between records are skipped.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    # Stored, so that both passes see the same blocks.
    lines = cut_lineage(text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))
    pieces = lines.mapInArrow(_pieces(_block_starts(lines), header), PIECES)
    so_far = Window.partitionBy("file").orderBy("block", "at")
    cut = pieces.where("not (starts and ends)").withColumn("record", F.sum(F.col("starts").cast("int")).over(so_far))
    part = F.struct("block", "at", "text")
    joined = cut.groupBy("file", "record").agg(F.array_join(F.transform(F.sort_array(F.collect_list(part)), lambda p: p["text"]), "\n").alias("text"))
    return pieces.where("starts and ends and text != ''").select("text").unionByName(joined.select("text"))
