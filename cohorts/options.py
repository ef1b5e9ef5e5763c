"""Configuration options shared by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

_COUNT_OPTIONS = "k biclusters row_limit user_sample epochs batch_size components top_artists recommendations".split()


@dataclass(frozen=True)
class Options:
    """Job configuration: output location, upstream results, filters and model parameters.

    Attributes:
        out_dir: Output store location. Defaults to a new directory in the workspace.
        results_dir: Store containing upstream job results. Any labels, model, behaviour groups or saved
            songs found there take precedence over those from the data directory.
        min_artist_plays: Minimum plays per artist. Applied before the user filter.
        min_user_plays: Minimum plays per user, counted after the artist filter.
        k: Number of k-means clusters.
        biclusters: Number of user-artist biclusters.
        seed: Seed for all random operations.
        row_limit: Maximum number of log rows to use, in export order, for a trial run.
        user_sample: Number of users to randomly sample for a trial run.
        search_k: Whether full pipeline runs also evaluate other values of k.
        k_range: Inclusive lower and upper bounds for the search over k. Defaults to 3 and 10.
            Setting it also enables the search in ``cluster_and_profile``.
        scaling: Feature scaling method for clustering: ``standard`` or ``minmax``.
        mini_batch: Whether pipeline runs fit centroids on random mini-batches instead of all users.
        epochs: Number of mini-batches.
        batch_size: Number of users in a mini-batch.
        components: Number of principal components to project users onto.
        top_artists: Number of top artists listed per user and per bicluster.
        recommendations: Number of songs recommended to each account.
        silhouette_tolerance: Error tolerance for the approximate silhouette, which scores a sample of
            users against all users. Set to 0 to score every user.
    """

    out_dir: str | None = None
    results_dir: str | None = None
    min_artist_plays: int = 5
    min_user_plays: int = 20
    k: int = 5
    biclusters: int = 4
    seed: int = 42
    row_limit: int | None = None
    user_sample: int | None = None
    search_k: bool = True
    k_range: Sequence[int] | None = None
    scaling: str = "standard"
    mini_batch: bool = False
    epochs: int = 30
    batch_size: int = 256
    components: int = 2
    top_artists: int = 10
    recommendations: int = 20
    silhouette_tolerance: float = 0.01

    def __post_init__(self) -> None:
        for name in _COUNT_OPTIONS:
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")
        for name in ("seed", "silhouette_tolerance"):
            if getattr(self, name) < 0:
                raise ValueError(
                    f"{name} must not be negative, not {getattr(self, name)}"
                )
        if not self.k_candidates or self.k_candidates[0] < 2:
            raise ValueError(
                f"k_range must rise from at least 2, unlike {self.k_range}"
            )

    @property
    def k_candidates(self) -> range:
        """Candidate values to evaluate in the search over k."""
        min_k, max_k = self.k_range or (3, 10)
        return range(min_k, max_k + 1)


DEFAULTS = Options()
