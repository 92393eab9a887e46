"""Distributed directory listing as a DataFrame. Unlike Spark's own listing, it includes empty files and folders.

Executors access the file system through Arrow. File systems that only Hadoop can open are listed on the driver.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork import storage
from catchwork.session import parallelism

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents, for the file systems that Arrow supports.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}

_LISTING_SCHEMA = "folder string, name string, is_folder boolean, modified bigint"
_ARROW_SCHEMA = pa.schema(
    {"folder": "string", "name": "string", "is_folder": "bool", "modified": "int64"}
)
_URI_PATTERN = r"(?s)([^:]+):(?://([^/]*))?(.*)"

Entry = tuple[str, bool, int]


def _get_filesystem(folder: str) -> fs.FileSystem:
    """Return the Arrow file system for a fully qualified path, resolving paths from the file system root."""
    scheme, authority, _ = re.fullmatch(_URI_PATTERN, folder).groups("")
    filesystem, root = fs.FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}://{authority}/")
    return fs.SubTreeFileSystem(root, filesystem)


def _path_from_uri(folder: str) -> str:
    return re.fullmatch(_URI_PATTERN, folder)[3].strip("/")


def _can_list_on_executors(folder: str) -> bool:
    try:
        return (
            _get_filesystem(folder).get_file_info(_path_from_uri(folder)).type
            == fs.FileType.Directory
        )
    except (KeyError, OSError, pa.ArrowException):
        return False


def _rows(folder: str, entries: Iterator[Entry]) -> pa.RecordBatch:
    visible_entries = [
        (folder, *entry) for entry in entries if not entry[0].startswith(("_", "."))
    ]
    return pa.record_batch(
        list(zip(*visible_entries or [(folder, None, None, None)])), _ARROW_SCHEMA
    )


def _list_folder_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem = None
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        filesystem = filesystem or _get_filesystem(folder)
        file_infos = filesystem.get_file_info(fs.FileSelector(_path_from_uri(folder)))
        yield _rows(
            folder,
            (
                (
                    info.base_name,
                    info.type == fs.FileType.Directory,
                    (info.mtime_ns or 0) // 10**6,
                )
                for info in file_infos
            ),
        )


def _list_on_executors(folders_df: DataFrame, folder_count: int) -> DataFrame:
    return folders_df.repartition(
        min(folder_count, parallelism(folders_df.sparkSession)), "folder"
    ).mapInArrow(_list_folder_batches, _LISTING_SCHEMA)


def _list_on_driver(folders_df: DataFrame) -> DataFrame:
    spark = folders_df.sparkSession
    batches = (
        _rows(folder, storage.entries(spark, folder))
        for (folder,) in folders_df.collect()
    )
    return spark.createDataFrame(
        pa.Table.from_batches(batches, _ARROW_SCHEMA), _LISTING_SCHEMA
    )


def entry_path(name: str = "name") -> Column:
    """Build an entry's full path from `folder` and the given name column."""
    return F.concat(F.rtrim("folder", F.lit("/")), F.lit("/"), name)


def list_folder(spark: SparkSession, root: str, with_inner: bool = False) -> DataFrame:
    """List the entries of `root` with columns `folder`, `name`, `is_folder` and `modified` (epoch milliseconds).

    `with_inner` lists subfolders recursively, one Spark job per level. An empty folder yields one row with a null
    name. As in Spark, names that start with '_' or '.' are skipped.
    """
    root_uri = storage.qualify_path(spark, root)
    use_executors = _can_list_on_executors(root_uri)
    folders_df = spark.range(0, 1, 1, 1).select(F.lit(root_uri).alias("folder"))
    folder_count = 1
    level_dfs = []
    while folder_count and (with_inner or not level_dfs):
        listing_df = (
            _list_on_executors(folders_df, folder_count)
            if use_executors
            else _list_on_driver(folders_df)
        )
        level_df, folder_count = storage.materialize_with_metrics(
            listing_df, F.count_if("is_folder")
        )
        folders_df = level_df.where("is_folder").select(entry_path().alias("folder"))
        level_dfs.append(level_df)
    return reduce(DataFrame.union, level_dfs)
