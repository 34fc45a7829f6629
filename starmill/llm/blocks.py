"""Exact Jaccard similarity within blocks of candidate documents.

A task keeps one block's build side (a few hundred documents) in memory at a time and streams the
probe side against it. Intersection sizes are computed by multiplying incidence matrices, so
candidate pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from enum import IntEnum
from fractions import Fraction
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.llm.ragged import run_starts
from starmill.llm.tasks import slice_batches
from starmill.llm.words import shingle_sets

# A document's weight is its shingle count plus a fixed overhead, which limits a block to about a
# million shingles and 512 documents.
BLOCK_WEIGHT = 1 << 20
DOCUMENT_WEIGHT = 1 << 11

_COLUMNS_PER_CHUNK = 1 << 12
_EDGES_PER_BATCH = 1 << 14


class BlockRole(IntEnum):
    """A document's role: build side (``LEADER``, ``RESIDENT``) or probe side (``VISITOR``)."""

    LEADER = 0
    RESIDENT = 1
    VISITOR = 2


class _BlockMember(NamedTuple):
    block: list[int]
    visits: bool
    doc_id: int
    shingles: np.ndarray


def link_blocks(
    members_df: DataFrame, threshold: Fraction, shingle_size: int, among_hosts: bool
) -> DataFrame:
    """Link similar documents by comparing each block's probe side with its build side.

    Args:
        members_df: Block members with ``role``, ``doc_id`` and ``text``. The composite key
            (``cell``, ``block``, ``sitting``) identifies the block.
        threshold: The minimum Jaccard similarity for an edge.
        shingle_size: The number of words per shingle.
        among_hosts: Whether to also compare build-side documents with each other.

    Returns:
        Edges (``doc_id``, ``linked_to``) with the same connected components as the full set of
        similar pairs. Build-side documents connected to their leader link directly to it.
    """

    def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockMember]:
        for texts, *metadata in slice_batches(batch.columns for batch in batches):
            sets = shingle_sets(texts, shingle_size).split()
            for shingles, role, doc_id, *block in zip(
                sets, *(c.to_pylist() for c in metadata)
            ):
                yield _BlockMember(block, role == BlockRole.VISITOR, doc_id, shingles)

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(read_members(batches), attrgetter("block"))
        edges = chain.from_iterable(
            _link_block(block, threshold, among_hosts) for _, block in blocks
        )
        for edge_batch in batched(edges, _EDGES_PER_BATCH):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["doc_id", "linked_to"]
            )

    key_cols = ["cell", "block", "sitting"]
    sorted_df = members_df.repartition(*key_cols).sortWithinPartitions(
        *key_cols, "role", "doc_id"
    )
    input_df = sorted_df.select("text", "role", "doc_id", *key_cols)
    return input_df.mapInArrow(link_partition, "doc_id bigint, linked_to bigint")


def _link_block(
    members: Iterable[_BlockMember], threshold: Fraction, among_hosts: bool
) -> Iterator[tuple]:
    build_side: list[_BlockMember] = []
    for is_probe, group in groupby(members, attrgetter("visits")):
        if not is_probe:
            build_side = list(group)
            if among_hosts:
                yield from _build_spanning_forest(
                    build_side,
                    *_find_similar_pairs(build_side, len(build_side), 0, threshold),
                )
        elif build_side:
            for probe_batch in _batch_probes(group):
                combined = build_side + probe_batch
                yield from _build_spanning_forest(
                    combined,
                    *_find_similar_pairs(
                        combined, len(build_side), len(build_side), threshold
                    ),
                )


def _batch_probes(probes: Iterable[_BlockMember]) -> Iterator[list[_BlockMember]]:
    """Yield probe-side documents in batches with a total weight of about ``BLOCK_WEIGHT``."""
    batch, weight = [], 0
    for probe in probes:
        batch.append(probe)
        weight += len(probe.shingles) + DOCUMENT_WEIGHT
        if weight >= BLOCK_WEIGHT:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _find_similar_pairs(
    members: Sequence[_BlockMember],
    left_end: int,
    right_start: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of similar pairs across ``members[:left_end]`` and ``members[right_start:]``."""
    sizes = np.array([len(member.shingles) for member in members])
    shingles = np.concatenate([member.shingles for member in members])
    order = shingles.argsort()
    rows = np.repeat(np.arange(len(members)), sizes)[order]

    # Only shingles shared by two distinct members, one on each side, need a matrix column.
    offsets = np.flatnonzero(run_starts(shingles[order]))
    min_row = np.minimum.reduceat(rows, offsets)
    max_row = np.maximum.reduceat(rows, offsets)
    is_shared = (min_row < max_row) & (min_row < left_end) & (max_row >= right_start)
    doc_freqs = np.diff(offsets, append=len(rows))
    n_columns = np.count_nonzero(is_shared)
    rows = rows[np.repeat(is_shared, doc_freqs)]
    columns = np.repeat(np.arange(n_columns), doc_freqs[is_shared])

    intersection = np.zeros((left_end, len(members) - right_start), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_CHUNK):
        end = min(start + _COLUMNS_PER_CHUNK, n_columns)
        chunk = slice(*np.searchsorted(columns, [start, end]))
        incidence = np.zeros((len(members), end - start), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += (incidence[:left_end] @ incidence[right_start:].T).astype(
            np.int64
        )
    union = sizes[:left_end, None] + sizes[right_start:] - intersection
    left, right = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return left, right + right_start


def _build_spanning_forest(
    members: Sequence[_BlockMember], left: np.ndarray, right: np.ndarray
) -> Iterator[tuple]:
    """Link each member to the first member of its connected component, omitting self-loops."""
    roots = np.arange(len(members))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    edges = (
        (member.doc_id, members[root].doc_id)
        for member, root in zip(members, roots.tolist())
    )
    return (edge for edge in edges if edge[0] != edge[1])
