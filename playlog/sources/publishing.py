"""Publish exports for downstream tools at a stable path that holds only the current version."""

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from playlog.sources import filesystem
from playlog.sources.filesystem import TemporaryFolder

log = logging.getLogger(__name__)

# Marker file for folders published by this module. Folders without it are never moved.
_MARKER = "_PUBLISHED"


def publish(
    spark: SparkSession, output: str, name: str, write: Callable[[str], object]
) -> str:
    """Call `write(staging_path)`, move the result to `<output>/<name>` and return that path.

    The previous version stays in place until the new one is complete, then is archived under
    `<output>/_superseded`, which table readers ignore and which is safe to clear. The path is
    briefly missing between the two renames, but never holds partial output or mixed versions.
    """
    path = f"{output}/{name}"
    path_exists = filesystem.exists(spark, path)
    if path_exists and not filesystem.exists(spark, f"{path}/{_MARKER}"):
        raise FileExistsError(f"{path} is not an earlier export, so it is left alone")

    with TemporaryFolder(spark, f"{output}/_drafts") as staging_folder:
        staging_path = f"{staging_folder.path}/{name}"
        write(staging_path)
        filesystem.write_text(spark, f"{staging_path}/{_MARKER}", "")
        if path_exists:
            filesystem.rename(
                spark, path, f"{output}/_superseded/{name}-{uuid4().hex[:16]}"
            )
        filesystem.rename(spark, staging_path, path)
    log.info("published %s", path)
    return path
