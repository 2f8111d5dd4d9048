"""A folder of raw text files loaded into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.profile import column_profile
from freshet.sources import raw_files

WINE_COLUMNS = ("sample_id bigint, fixed_acidity double, volatile_acidity double, citric_acid double, residual_sugar double, "
                "chlorides double, free_sulfur_dioxide double, total_sulfur_dioxide double, density double, ph double, "
                "sulphates double, alcohol double, quality bigint")
CENSUS_COLUMNS = ("record_id bigint, age bigint, workclass string, fnlwgt bigint, education string, education_num bigint, "
                  "marital_status string, occupation string, relationship string, race string, gender string, "
                  "capital_gain bigint, capital_loss bigint, hours_per_week bigint, native_country string, income_bracket string")


def import_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the files of ``folder`` into tables under ``out`` and report what each of their columns holds.

    The files are train.txt (readings), truth.txt (cycles left by unit), wine.csv, census.csv and census.jsonl.
    Lines that don't parse go to ``out``/rejected with file and line number.
    """
    loaded = {
        "train.txt": raw_files.read_readings(spark, f"{folder}/train.txt"),
        "truth.txt": raw_files.read_truth(spark, f"{folder}/truth.txt"),
        "wine.csv": raw_files.read_csv(spark, f"{folder}/wine.csv", WINE_COLUMNS, ";"),
        "census.csv": raw_files.read_csv(spark, f"{folder}/census.csv", CENSUS_COLUMNS),
        "census.jsonl": raw_files.read_json_table(spark, f"{folder}/census.jsonl", CENSUS_COLUMNS),
    }
    reports = []
    for name, (table, rejected) in loaded.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        rejected.write.mode("overwrite").parquet(f"{out}/rejected/{name}")
        reports.append(column_profile(spark.read.parquet(f"{out}/{name}")).select(F.lit(name).alias("file_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
