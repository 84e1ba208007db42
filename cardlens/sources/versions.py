"""Output folders that are replaced without removing anything.

Every write goes to a new folder ``version=N`` below the output's own one, and readers take
the newest version that is complete, which is when Spark has put its ``_SUCCESS`` file there.
So a failed job leaves the output before it in force, and a wrong path costs no files.
Older versions may be removed by hand at any time.
"""

from pyspark.sql import SparkSession


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, on whatever storage the path names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def _number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def next_number(spark: SparkSession, folder: str, name: str) -> int:
    """The number after the highest N of the folders ``name=N`` in ``folder`` (a glob pattern), complete or not; 0 at first."""
    return 1 + max(map(_number, _found(spark, f"{folder}/{name}=*")), default=-1)


def next_version(spark: SparkSession, path: str) -> str:
    """The folder to which the next write of the output at ``path`` goes."""
    return f"{path}/version={next_number(spark, path, 'version')}"


def newest_versions(spark: SparkSession, path: str) -> list[str]:
    """The newest complete version of the output at ``path``, or of each output in a folder right below it."""
    newest: dict[str, str] = {}
    for pattern in (f"{path}/version=*/_SUCCESS", f"{path}/*/version=*/_SUCCESS"):
        for version in sorted((mark.rpartition("/")[0] for mark in _found(spark, pattern)), key=_number):
            newest[version.rpartition("/")[0]] = version
    return list(newest.values())
