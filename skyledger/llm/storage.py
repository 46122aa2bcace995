"""Files on storage that all executors share, written so that a stopped or repeated task leaves no half file."""

from __future__ import annotations

from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from skyledger.session import shared_checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The address of a new folder below the shared one that spark.checkpoint.dir names."""
    root = shared_checkpoint_dir(spark)
    folder = f"{root if '://' in root or root.startswith('file:') else f'file://{root}'}/{purpose}-{uuid4().hex}"
    files, path = opened(folder)
    files.create_dir(path)
    return folder


def opened(address: str) -> tuple[FileSystem, str]:
    """The file system of an address and the path in it."""
    if address.startswith("file:/") and not address.startswith("file://"):
        address = f"file://{address[5:]}"
    return FileSystem.from_uri(address)


class Draft:
    """A file under a temporary name, which gets its own name once it is complete.

    The content of a name never varies, so a repeated task may put its file in the place of the first.
    """

    def __init__(self, folder: str):
        self.files, self.folder = opened(folder)
        self.unfinished = f"{self.folder}/_unfinished-{uuid4().hex}"
        self.out = self.files.open_output_stream(self.unfinished)

    def commit(self, name: str) -> None:
        self.out.close()
        self.files.move(self.unfinished, f"{self.folder}/{name}")


def remove(folder: str) -> None:
    """Delete a folder that `new_folder` made in this run."""
    files, path = opened(folder)
    files.delete_dir(path)
