"""Helpers for marker files and small reports on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import islice
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _locate(spark, location)
    return fs.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _locate(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


class ListedFile(NamedTuple):
    """A file's full URI (``location``), ``path`` without scheme or host, and ``parts`` relative to the listed folder."""

    location: str
    path: str
    parts: tuple[str, ...]
    size: int


def list_files(
    spark: SparkSession, folder: str, parts: tuple[str, ...] = ()
) -> Iterator[ListedFile]:
    """Recursively yield the files under a folder, including hidden files."""
    fs, root = _locate(spark, folder)
    for entry in fs.listStatus(root):
        path = entry.getPath()
        if entry.isDirectory():
            yield from list_files(spark, path.toString(), (*parts, path.getName()))
        else:
            yield ListedFile(
                path.toString(),
                path.toUri().getPath(),
                (*parts, path.getName()),
                entry.getLen(),
            )


def first_lines(spark: SparkSession, location: str, count: int) -> list[str]:
    """Read the first ``count`` non-empty lines of a UTF-8 file, decompressing it if needed."""
    fs, path = _locate(spark, location)
    java_class = partial(getattr, spark._jvm)
    codec = java_class("org.apache.hadoop.io.compress.CompressionCodecFactory")(
        fs.getConf()
    ).getCodec(path)
    stream = codec.createInputStream(fs.open(path)) if codec else fs.open(path)
    stream_reader = java_class("java.io.InputStreamReader")(stream, "UTF-8")
    with closing(java_class("java.io.BufferedReader")(stream_reader)) as reader:
        return list(islice(filter(None, iter(reader.readLine, None)), count))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, path = _locate(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, location, text.encode())


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    fs, path = _locate(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def validate_no_path_overlap(
    spark: SparkSession, input_location: str, output_location: str
) -> None:
    """Raise ``ValueError`` if the output would overwrite the input or be read as input on a rerun."""

    def qualify_path(location: str) -> str:
        fs, path = _locate(spark, location)
        return fs.makeQualified(path).toString().rstrip("/") + "/"

    source = qualify_path(input_location)
    target = qualify_path(output_location)
    if source.startswith(target) or target.startswith(source):
        raise ValueError(
            f"The output {output_location} overlaps the input {input_location}"
        )
