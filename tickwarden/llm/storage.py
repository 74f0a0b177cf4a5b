"""Binary file access from Spark tasks on local, HDFS, S3 and other Arrow file systems."""

import re

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if local_match := re.fullmatch(r"(?:file:)?/*(/.*)", path, re.DOTALL):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
