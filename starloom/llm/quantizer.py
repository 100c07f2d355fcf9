"""IVF-PQ for unit vectors: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass, replace

import numpy as np

SUBSPACE_WIDTH = 8

_CODEWORDS = 256
_POINTS_PER_LIST = 16
_KMEANS_STEPS = 8
_TRIALS = 4096
_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer. Vectors are assigned to their nearest centroid's list; searches scan the ``probes`` nearest lists.

    The residual from the centroid is split into subspaces, and each subvector is encoded as the
    one-byte index of its nearest codeword in that subspace's codebook.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int = 1

    def probe(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each unit vector, starting with its assigned list."""
        return _nearest_centres(vectors, self.centroids, self.probes)

    def first_within(self, vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return each unit vector's first centroid with similarity >= ``min_cosine`` (in double precision), or -1."""
        centroids = self.centroids.astype(np.float64)
        unit_centroids = centroids / np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
        )
        first_matches = []
        for batch in _parts(len(vectors), len(unit_centroids)):
            is_match = vectors[batch] @ unit_centroids.T >= min_cosine
            first_matches.append(
                np.where(is_match.any(axis=1), is_match.argmax(axis=1), -1)
            )
        return np.concatenate(first_matches)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's PQ code and Euclidean reconstruction error."""
        subvectors = _split_subspaces(vectors - self.centroids[list_ids])
        codes = np.stack(
            [
                _nearest_centres(subspace, codebook)[:, 0]
                for subspace, codebook in zip(subvectors, self.codebooks)
            ]
        )
        reconstructed = np.stack(
            [codebook[code] for code, codebook in zip(codes, self.codebooks)]
        )
        return np.ascontiguousarray(codes.T, np.uint8), np.sqrt(
            ((subvectors - reconstructed) ** 2).sum(axis=(0, 2))
        )

    def distances(
        self, codes: np.ndarray, queries: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Compute asymmetric distances between a list's codes (rows) and exact queries (columns) by table lookup."""
        squared = np.zeros((len(codes), len(queries)), np.float32)
        for code, subspace, codebook in zip(
            codes.T, _split_subspaces(queries - self.centroids[list_id]), self.codebooks
        ):
            squared += _squared_distances(codebook, subspace)[code]
        return np.sqrt(np.maximum(squared, 0))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision. Rows are rescaled first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_quantizer(
    sample: np.ndarray, n_lists: int, min_cosine: float, recall: float
) -> Quantizer:
    """Train a quantizer on unit vectors, with enough probes to reach ``recall`` for pairs at ``min_cosine``."""
    rng = np.random.default_rng(0)
    centroids = _kmeans(
        sample, max(1, min(n_lists, len(sample) // _POINTS_PER_LIST)), rng
    )
    residuals = _split_subspaces(
        sample - centroids[_nearest_centres(sample, centroids)[:, 0]]
    )
    quantizer = Quantizer(
        centroids,
        np.stack(
            [
                _kmeans(subspace, min(_CODEWORDS, len(subspace)), rng)
                for subspace in residuals
            ]
        ),
    )
    return replace(
        quantizer, probes=_estimate_n_probes(sample, centroids, min_cosine, recall, rng)
    )


def _estimate_n_probes(
    sample: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probe count from worst-case pairs: sample vectors and copies rotated exactly to the threshold.

    Vectors are rotated towards other sample vectors to follow the directions in which the data vary.
    A pair counts as found if either vector probes the other's list.
    """
    anchors, targets = sample[rng.integers(len(sample), size=(2, _TRIALS))]
    orthogonal = targets + rng.normal(scale=1e-3, size=targets.shape)
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    rotated = min_cosine * anchors + np.sqrt(1 - min_cosine**2) * orthogonal
    required_probes = []
    for batch in _parts(_TRIALS, len(centroids)):
        distances = np.stack(
            [
                _squared_distances(vectors[batch], centroids)
                for vectors in (anchors, rotated)
            ]
        )
        other_list_distances = np.take_along_axis(
            distances, distances.argmin(axis=2, keepdims=True)[::-1], axis=2
        )
        required_probes.append(
            (distances <= other_list_distances).sum(axis=2).min(axis=0)
        )
    return int(np.quantile(np.concatenate(required_probes), recall, method="higher"))


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), k, replace=False)].astype(np.float32)
    for _ in range(_KMEANS_STEPS):
        nearest = _nearest_centres(points, centroids)[:, 0]
        sizes = np.bincount(nearest, minlength=k)
        sums = np.stack(
            [np.bincount(nearest, column, k) for column in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest_centres(
    points: np.ndarray, centroids: np.ndarray, count: int = 1
) -> np.ndarray:
    nearest = []
    for batch in _parts(len(points), len(centroids)):
        distances = _squared_distances(points[batch], centroids)
        nearest.append(
            distances.argmin(axis=1, keepdims=True)
            if count == 1
            else distances.argsort(axis=1)[:, :count]
        )
    return np.concatenate(nearest)


def _parts(n_points: int, n_centroids: int) -> list[slice]:
    batch_size = max(1, _DISTANCES_PER_BATCH // n_centroids)
    return [
        slice(start, start + batch_size) for start in range(0, n_points, batch_size)
    ]


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    columns = columns.astype(np.float32)
    squared = (-2 * rows) @ columns.T
    squared += (rows**2).sum(axis=1, keepdims=True)
    squared += (columns**2).sum(axis=1)
    return squared


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad vectors and split them into one array of subvectors per subspace."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH)))
    return padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)
