"""Panel image catalogue: image files matched to sellable faces by file name.

A file named ``FACE`` or ``FACE_n`` (any case, any extension) shows that face; the images of a
face are numbered by ``n`` (none counts as 0) and then by name.  Files matching no face and
faces without any image are reported too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

IMAGE_GLOB = "*.{jpg,jpeg,png,JPG,JPEG,PNG}"


def list_images(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the image files under ``folder``; only the listing is read, not the bytes."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", IMAGE_GLOB).option("recursiveFileLookup", "true")
        .load(folder).select("path")
    )


def catalog_images(files: DataFrame, faces: DataFrame) -> DataFrame:
    """``files``: path; ``faces``: site_id, face.  Returns kind (IMAGE, UNMATCHED_FILE,
    FACE_WITHOUT_IMAGE), site_id, face, file_name and the image's number within its face."""
    name = F.regexp_extract("path", r"([^/\\]+)$", 1)
    stem = F.upper(F.regexp_replace(name, r"\.[^.]*$", ""))
    parsed = files.select(
        "path", name.alias("file_name"),
        F.regexp_extract(stem, r"^(.*?)(?:_([0-9]+))?$", 1).alias("face"),
        F.coalesce(F.regexp_extract(stem, r"^(.*?)(?:_([0-9]+))?$", 2).try_cast("int"), F.lit(0)).alias("n"),
    )
    fc = faces.select("site_id", F.upper(F.trim("face")).alias("face")).distinct()
    matched = parsed.join(fc, "face")
    w = Window.partitionBy("site_id", "face").orderBy("n", "file_name")
    images = matched.select(
        F.lit("IMAGE").alias("kind"), "site_id", "face", "file_name", F.row_number().over(w).cast("int").alias("seq")
    )
    unmatched = parsed.join(fc, "face", "left_anti").select(
        F.lit("UNMATCHED_FILE").alias("kind"), F.lit(None).cast("long").alias("site_id"), "face", "file_name",
        F.lit(None).cast("int").alias("seq"),
    )
    bare = fc.join(parsed.select("face").distinct(), "face", "left_anti").select(
        F.lit("FACE_WITHOUT_IMAGE").alias("kind"), "site_id", "face", F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("seq"),
    )
    return images.unionByName(unmatched).unionByName(bare)
