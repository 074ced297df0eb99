"""Pipe a DataFrame as COPY text to an external loader process."""

from __future__ import annotations

import itertools
import shlex
import subprocess
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame

from longshore.errors import LoadError
from longshore.frames import materialize
from longshore.functions.copy_text import LINE_END
from longshore.operators.copy_lines import LINE, Converters, encode_lines
from longshore.task_io import BATCH_BYTES, decode_line_batches, encode_line_batch


def pipe_to_loader(
    df: DataFrame, command: str | Sequence[str], converters: Converters | None = None
) -> DataFrame:
    """Run the command once per non-empty partition, piping the partition's COPY lines to stdin.

    The load runs eagerly and returns the stdout lines, materialized in the work folder so that
    actions on the result do not rerun the load. A non-zero exit status fails the load.
    Spark may retry a partition after a failure, so the loader should stage its input.
    """
    arguments = shlex.split(command) if isinstance(command, str) else list(command)
    lines_df = encode_lines(df, converters)
    return materialize(
        lines_df.mapInArrow(partial(_run_loader, arguments), f"{LINE} string")
    )


def _run_loader(
    arguments: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        encode_line_batch(batch.column(0), LINE_END)
        for batch in batches
        if batch.num_rows
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    process = subprocess.Popen(arguments, stdin=subprocess.PIPE, stdout=subprocess.PIPE)
    # Write stdin and read stdout concurrently to avoid a deadlock if the loader prints as it reads.
    with process, ThreadPoolExecutor(max_workers=1) as pool:
        try:
            write_future = pool.submit(
                _write_to_stdin, itertools.chain([first_chunk], chunks), process.stdin
            )
            yield from decode_line_batches(
                iter(partial(process.stdout.read, BATCH_BYTES), b""), LINE
            )
            if status := process.wait():
                raise LoadError(
                    f"the loader {arguments[0]} exited with status {status}"
                )
            write_future.result()
        finally:
            process.kill()


def _write_to_stdin(chunks: Iterator[memoryview], stdin: IO[bytes]) -> None:
    with stdin:
        for chunk in chunks:
            stdin.write(chunk)
