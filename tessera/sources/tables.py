"""Declared schemas for the data sets the jobs read, and a reader that uses them.

Reading with a declared schema skips footer-driven inference, fails fast on a
drifted file and lets Catalyst prune columns and push filters into the
parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "flowers": _schema(
        ("flower_id", _L), ("sepal_length_cm", _D), ("sepal_width_cm", _D),
        ("petal_length_cm", _D), ("petal_width_cm", _D), ("species", _S)),
    "passengers": _schema(
        ("passenger_id", _L), ("survived", _L), ("pclass", _L), ("name", _S),
        ("sex", _S), ("age", _D), ("sibsp", _L), ("parch", _L), ("ticket", _S),
        ("fare", _D), ("cabin", _S), ("embarked", _S)),
    "heart_checks": _schema(
        ("record_id", _L), ("male", _L), ("age", _L), ("education", _D),
        ("current_smoker", _L), ("cigs_per_day", _D), ("bp_meds", _D),
        ("prevalent_stroke", _L), ("prevalent_hyp", _L), ("diabetes", _L),
        ("tot_chol", _D), ("sys_bp", _D), ("dia_bp", _D), ("bmi", _D),
        ("heart_rate", _D), ("glucose", _D), ("ten_year_chd", _L)),
    "screenings": _schema(
        ("screening_id", _L),
        *[(f"a{i}_score", _L) for i in range(1, 11)],
        ("age", _D), ("gender", _S), ("ethnicity", _S), ("jaundice", _S),
        ("autism", _S), ("country_of_res", _S), ("used_app_before", _S),
        ("result", _D), ("age_desc", _S), ("relation", _S), ("class_asd", _L)),
    "films": _schema(
        ("film_id", _L), ("title", _S), ("original_title", _S), ("genres", _S),
        ("keywords", _S), ("overview", _S), ("release_date", _S), ("popularity", _D)),
    "credits": _schema(("movie_id", _L), ("title", _S), ("cast", _S), ("crew", _S)),
    "breweries": _schema(("brewery_id", _L), ("name", _S), ("city", _S), ("state", _S)),
    "beers": _schema(
        ("beer_id", _L), ("name", _S), ("style", _S), ("abv", _D), ("ibu", _D),
        ("ounces", _D), ("brewery_id", _L)),
    "housing_lines": _schema(("file_id", _L), ("line_no", _L), ("line", _S)),
    "pixel_images": _schema(
        ("image_id", _L), ("dataset", _S), ("path", _S), ("split", _S), ("label", _L),
        ("height", _I), ("width", _I), ("channels", _I),
        ("pixels", T.ArrayType(T.FloatType(), True))),
    "image_files": _schema(("file_id", _L), ("path", _S), ("content", T.BinaryType())),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema.

    Unknown names fall back to the file's own schema.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
