"""Job inputs and the derived tables shared across jobs. Each is computed at most once."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohorts.functions.frames import (
    create_empty_df,
    materialize_in_memory,
    union_by_name,
)
from cohorts.functions.joins import filter_by_key_frequency
from cohorts.functions.threads import once
from cohorts.operators import behavior, features, history, log, matrix, tallies
from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.operators.matrix import PlayMatrix
from cohorts.operators.recommend import Recommender
from cohorts.operators.scaling import ClusterModel, Scaler
from cohorts.operators.segments import MODEL_LABEL_COLUMNS
from cohorts.options import DEFAULTS, Options
from cohorts.plans import fits
from cohorts.sources.files import Folder
from cohorts.sources.store import Store, Transaction
from cohorts.sources.tables import read_optional_table, read_table
from cohorts.streaming import history as live_history
from cohorts.workspace import materialize, scratch_space

SAVED_LISTS = "saved_lists"


class Study:
    """The tables in ``data_dir``, read according to ``options``. ``overrides`` replace input tables by name."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        options: Options = DEFAULTS,
        **overrides: DataFrame,
    ):
        self.spark = spark
        self.options = options
        self.minimums = (options.min_artist_plays, options.min_user_plays)
        self._data_dir = data_dir
        self._given = overrides
        self._results = (
            Store(spark, options.results_dir).snapshot() if options.results_dir else ()
        )
        if options.results_dir and not self._results.manifest["tables"]:
            raise FileNotFoundError(f"{options.results_dir} holds no results")

    @once
    def store(self) -> Store:
        """The job's output store."""
        return Store(self.spark, self.options.out_dir)

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically, then clean up its intermediate tables.

        The study cannot be reused afterwards: only published tables remain readable.
        """
        with scratch_space(), self.store.transaction() as txn:
            yield txn

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read an input table, raising an error if the table or a column is missing."""
        return (
            self._given[name]
            if name in self._given
            else read_table(self.spark, self._data_dir, name, columns)
        )

    def optional_table(
        self, name: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read an input table, returning an empty DataFrame if the table or a column is missing."""
        return read_optional_table(self.spark, self._data_dir, name, columns)

    def origin(self, name: str) -> str:
        """Return the fully qualified URI of the directory containing an input's raw files."""
        return f"{Folder(self.spark, self._data_dir).uri}/{name}"

    def user_labels(self, *models: str, optional: bool = False) -> DataFrame:
        """Return the users labeled by all ``models`` (both by default), with ``user_segments`` column names.

        Each model's labels come from the previous results if available, otherwise from the data
        directory. With ``optional``, a missing or incomplete input table is treated as empty.
        """
        published_labels = {
            model: self._published_labels(model)
            for model in models or MODEL_LABEL_COLUMNS
        }
        label_dfs = [
            labels for labels in published_labels.values() if labels is not None
        ]
        if fallback_columns := [
            MODEL_LABEL_COLUMNS[model]
            for model, labels in published_labels.items()
            if labels is None
        ]:
            columns = ["userid", *fallback_columns]
            user_segments = (
                self.optional_table("user_segments")
                if optional
                else self.table("user_segments", columns)
            )
            label_dfs.append(user_segments.select(*columns))
        labels = reduce(lambda left, right: left.join(right, "userid"), label_dfs)
        return labels.select(
            "userid", *(MODEL_LABEL_COLUMNS[model] for model in published_labels)
        )

    def segmented_users(self, optional: bool = False) -> DataFrame:
        """Return each ``userid`` labeled by either model in the previous results, falling back to the data directory."""
        user_id_dfs = [
            labels.select("userid")
            for labels in map(self._published_labels, MODEL_LABEL_COLUMNS)
            if labels is not None
        ]
        if user_id_dfs:
            return union_by_name(user_id_dfs).distinct()
        return (self.optional_table if optional else self.table)(
            "user_segments", ["userid"]
        )

    def artist_labels(self) -> DataFrame:
        """Return each artist's ``bicluster``, always from the same source as the users' bicluster labels."""
        if self._published_labels("biclustering") is None:
            return self.table("artist_segments")
        return self._results.read(fits.ARTIST_LABELS)

    def _published_labels(self, model: str) -> DataFrame | None:
        table, column = fits.USER_LABELS[model]
        if (
            self.options.out_dir
            and not self.builds_on_own_store
            and table in self.store.snapshot()
        ):
            raise ValueError(
                f"{self.store.path} holds another {model} than the one this job reads; "
                "name it as the results to build on, or choose another output folder"
            )
        if table in self._results:
            return self._results.read(table).selectExpr(
                "userid", f"{column} AS {MODEL_LABEL_COLUMNS[model]}"
            )
        if fits.ASSIGNMENTS in self._results:
            return self._results.read(fits.ASSIGNMENTS).select(
                "userid", MODEL_LABEL_COLUMNS[model]
            )
        return None

    @property
    def builds_on_own_store(self) -> bool:
        """Whether the previous results are in the job's own output directory."""
        paths = (self.options.results_dir, self.options.out_dir)
        return all(paths) and len({Folder(self.spark, path).uri for path in paths}) == 1

    @once
    def listens(self) -> DataFrame:
        """The unfiltered listening log, with the row limit and user sampling applied if configured."""
        listens = self.table("listens")
        if self.options.row_limit:
            listens = materialize(log.get_first_rows(listens, self.options.row_limit))
        if self.options.user_sample:
            listens = materialize(
                log.sample_users(listens, self.options.user_sample, self.options.seed)
            )
        return listens

    @once
    def filtered_listens(self) -> DataFrame:
        """The listening log without rare artists and inactive users."""
        return log.filter_listens(self.listens, *self.minimums)

    @once
    def play_counts(self) -> DataFrame:
        """Play counts per user and artist from the filtered log, for jobs that read them once."""
        return matrix.play_counts(self.listens, *self.minimums)

    @once
    def matrix(self) -> PlayMatrix:
        """The user-artist play matrix of the filtered log, for jobs that read it repeatedly."""
        return PlayMatrix(self.play_counts)

    @once
    def name_tallies(self) -> DataFrame:
        """Per-user aggregates by artist name and by track title, excluding rare artists."""
        return tallies.aggregate_by_name(
            tallies.from_listens(self.listens), self.options.min_artist_plays
        )

    @once
    def listening_features(self) -> DataFrame:
        """The user features derived only from the listening log."""
        return features.listening_features(
            self.name_tallies, self.options.min_user_plays
        )

    @once
    def features(self) -> DataFrame:
        """The listening features enriched with age and gender."""
        return features.add_demographics(
            self.listening_features, self.table("profiles")
        )

    @once
    def scaler(self) -> Scaler:
        """The scaler fitted on the current features."""
        return Scaler.fit(self.features, NUMERIC_FEATURES, self.options.scaling)

    @once
    def points(self) -> DataFrame:
        """Each user's scaled feature ``vector``."""
        return self.scaler.points(self.features)

    @once
    def saved_model(self) -> ClusterModel:
        """The validated scaler and centroids of a previously fitted model."""
        is_published = fits.CLUSTER_MODEL in self._results
        model_df = (
            self._results.read(fits.CLUSTER_MODEL)
            if is_published
            else self.table("saved_model")
        )
        return ClusterModel.from_table(model_df, NUMERIC_FEATURES)

    def classified(self, approximate: bool = False) -> DataFrame:
        """Return the listening features with thresholds and behaviour groups computed from the current data."""
        features_df = materialize(self.listening_features)
        return behavior.classify(
            features_df, behavior.compute_thresholds(features_df, approximate)
        )

    @once
    def behavior(self) -> DataFrame:
        """The app's behaviour groups: read from previous results, else computed from the log, else empty."""
        if "behavior_groups" in self._results:
            return self._results.read("behavior_groups")
        try:
            return self.classified()
        except FileNotFoundError:
            return create_empty_df(self.spark, "userid string, behavior_group string")

    @once
    def saved_lists(self) -> DataFrame:
        """Each account's saved songs as last written by the history stream or jobs, falling back to ``saved_songs``."""
        if live_history.INITIAL_LISTS in self._results:
            return live_history.read_current_lists(
                Store(self.spark, self.options.results_dir)
            )
        if SAVED_LISTS in self._results:
            return self._results.read(SAVED_LISTS).select(*history.LIST_COLUMNS)
        return history.saved_lists(self.table("saved_songs"))

    @once
    def recommender(self) -> Recommender:
        """The recommender for all accounts, based on the unfiltered log."""
        return Recommender(
            self.table("accounts"),
            self.listens,
            self.saved_lists,
            self.options.recommendations,
        )


class FullStudy(Study):
    """A study for jobs that need the features, play matrix and statistics together.

    All three derive from one materialized aggregate, which reduces six scans of the log to two,
    one of which reads only the artists.
    """

    @once
    def name_tallies(self) -> DataFrame:
        return materialize(super().name_tallies)

    @once
    def play_counts(self) -> DataFrame:
        return tallies.cells(self._active_tallies)

    @once
    def statistics(self) -> DataFrame:
        """The size and time range of the filtered log."""
        return materialize_in_memory(
            tallies.statistics(self._active_tallies), 1, "rows of statistics"
        )

    @once
    def _active_tallies(self) -> DataFrame:
        return filter_by_key_frequency(
            self.name_tallies, "userid", self.options.min_user_plays, "plays"
        )
