"""Table access for a churn project, and the column names that its jobs depend on."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from thresher.operators.dictionary import Features, get_enabled_features
from thresher.operators.labels import Label
from thresher.operators.prepare import normalize_columns
from thresher.settings import ProbeSettings
from thresher.sources.delimited import read_lines
from thresher.sources.lists import read_dictionary, read_ranking
from thresher.sources.storage import StoredPath

TARGET = "churn"
LABEL = Label(TARGET, negative=0, positive=1)
SUBSCRIBER_KEY = "subscriber_id"
ACCOUNT_KEY = "account_id"
SUBSCRIBER_PROBE = ProbeSettings(key=(SUBSCRIBER_KEY,))
SCORED_MODEL_KEY = ("trial_id", "step", "split")

# Schema of a raw extract.
EXTRACT_TYPES = {
    "subscriber_id": "bigint",
    "account_id": "bigint",
    "snapshot_date": "date",
    "tenure_months": "double",
    "monthly_fee": "double",
    "total_billed": "double",
    "support_calls": "double",
    "contract_term": "string",
    "postal_zone": "string",
    "has_fiber": "boolean",
    "fax_minutes": "double",
    "agent_note": "string",
    "churn": "int",
}


class DataFolder:
    """Reads a project's tables, each stored as a file or folder named ``NAME.parquet``.

    Some inputs fall back to text formats: the dictionary and the ranking to ``NAME.csv``, and the raw extracts and
    archived logs to a folder ``NAME`` of delimited files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return normalize_columns(self._spark.read.parquet(self.path(name)))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source."""
        path = self.path(name)
        # The file source requires a folder or a glob, so a single file is passed as a glob that matches only that file.
        source = (
            path
            if StoredPath(self._spark, path).is_folder()
            else f"{self._path}/{{{name}}}.parquet"
        )
        return normalize_columns(
            self._spark.readStream.schema(
                self._spark.read.parquet(path).schema
            ).parquet(source)
        )

    def lines(self, name: str) -> DataFrame:
        return (
            self.table(name)
            if self._has_table(name)
            else read_lines(self._spark, f"{self._path}/{name}")
        )

    @cached_property
    def train(self) -> DataFrame:
        return self.table("churn_train")

    @cached_property
    def valid(self) -> DataFrame:
        return self.table("churn_valid")

    @property
    def splits(self) -> dict[str, DataFrame]:
        return {"train": self.train, "valid": self.valid}

    @cached_property
    def dictionary(self) -> DataFrame:
        name = "feature_dictionary"
        return (
            self.table(name)
            if self._has_table(name)
            else read_dictionary(self._spark, f"{self._path}/{name}.csv")
        )

    @cached_property
    def ranking(self) -> DataFrame:
        name = "feature_ranking"
        return (
            self.table(name)
            if self._has_table(name)
            else read_ranking(self._spark, f"{self._path}/{name}.csv")
        )

    @cached_property
    def features(self) -> Features:
        return get_enabled_features(self.dictionary, self.train.columns, TARGET)

    @cached_property
    def run_log(self) -> DataFrame:
        return self.table("run_log")

    @cached_property
    def run_settings(self) -> DataFrame:
        return self.table("run_settings")

    def _has_table(self, name: str) -> bool:
        return StoredPath(self._spark, self.path(name)).exists()
