"""A Spark data source for the members of ZIP archives.

Each member is a partition.  Its task opens the archive itself and reads only
the bytes of that member, a block at a time, so archives and members may be of
any size and no row holds more than one block.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Bytes of a member that are unpacked together, up to the end of a line.
BLOCK_BYTES = 1 << 20


def _open(address: str) -> zipfile.ZipFile:
    files, path = fs.FileSystem.from_uri(address)
    return zipfile.ZipFile(files.open_input_file(path))


def archive_address(spark: SparkSession, path: str) -> str:
    """The full address (``file:///...``, ``hdfs://...``) of a path as Spark understands it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return f"{full.getScheme()}://{full.getRawAuthority() or ''}{full.getRawPath()}"


def member_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the members, from the directory at the archive's end."""
    with _open(archive_address(spark, path)) as archive:
        return archive.namelist()


@dataclass
class Member(InputPartition):
    name: str


class _MemberReader(DataSourceReader):
    def __init__(self, address: str, names: list[str]):
        self.address, self.names = address, names

    def partitions(self) -> list[Member]:
        return [Member(name) for name in self.names]

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        with _open(self.address) as archive, archive.open(partition.name) as file:
            while block := file.read(BLOCK_BYTES) + file.readline():
                yield pa.RecordBatch.from_arrays([pa.array([partition.name]), pa.array([block.removesuffix(b"\n")], pa.binary())], names=["member", "lines"])


class ArchiveMembers(DataSource):
    """Rows (member, lines): blocks of whole lines, without the last line's end."""

    @classmethod
    def name(cls) -> str:
        return "archive_members"

    def schema(self) -> str:
        return "member string, lines binary"

    def reader(self, schema) -> DataSourceReader:
        return _MemberReader(self.options["path"], self.options["members"].split("/"))


def read_members(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Blocks of lines of the named members of an archive."""
    spark.dataSource.register(ArchiveMembers)
    return spark.read.format("archive_members").option("members", "/".join(names)).load(archive_address(spark, path))
