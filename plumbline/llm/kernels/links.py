"""Reduce a bounded set of edges while preserving its connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from plumbline.kernels.arrays import coalesce_batches

_EDGES_PER_BATCH = 1 << 19


def as_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``spanning_star_edges`` to each coalesced batch of edges ``a``, ``b``."""
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        star_edges = spanning_star_edges(
            np.array([edges["a"].to_numpy(), edges["b"].to_numpy()])
        )
        yield pa.record_batch(list(star_edges), ["a", "b"])


def spanning_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each connected component's minimum node to its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.array([nodes[root], nodes])[:, nodes[root] != nodes]
