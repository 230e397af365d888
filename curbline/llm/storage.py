"""Access shared storage from within a task, where Spark's readers are unavailable."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and the path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
