"""Estimate the recall of a vector similarity search using one scan and a bounded sample.

Ground truth comes from comparing sampled vectors with all others by brute force, which is
uninformative when links are rare. The audit therefore also injects synthetic probes next to
additional sampled vectors. Each probe is offset in a random direction and lies just within the
similarity threshold, making it the worst case for the search. Probes are sharded, indexed and
searched like any other vector. The probe for node n has id -1 - n, and links involving probes are
excluded from the results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fundgauge.llm.frames import arrow_schema, to_list_array, materialize
from fundgauge.llm.vectors import DIGEST, group_by_dimension, chunks, to_unit_matrix

# A probe's margin above the cosine threshold, as a fraction of the gap between the threshold and 1.
PROBE_MARGIN = 0.002

_PROBES_SCHEMA = "node long, vector array<double>"


class RecallAudit(NamedTuple):
    """Ground truth for measuring recall.

    Attributes:
        true_links: Exact link count for each sampled node with at least one link.
        probes: Synthetic probe vectors, as node rows.
        planted: Number of probes.
    """

    true_links: dict[int, int]
    probes: DataFrame
    planted: int

    def recalls(self, found_links: DataFrame) -> tuple[float, float]:
        """Return the sample recall and probe recall for rows of ``node, linked_nodes``.

        Sample recall is the lower of overall recall and mean per-vector recall. It falls back to
        probe recall if the sampled vectors have no links. Probes can be generated as long as some
        vector has at least two dimensions.
        """
        sample_ids_sql = ", ".join(map(str, self.true_links)) or "NULL"
        audited = found_links.filter(f"node < 0 OR node IN ({sample_ids_sql})")
        found_counts = dict(audited.groupBy("node").sum("linked_nodes").collect())
        probe_recall = (
            sum(node < 0 for node in found_counts) / self.planted
            if self.planted
            else 1.0
        )
        if not self.true_links:
            return probe_recall, probe_recall
        expected = np.array(list(self.true_links.values()))
        actual = np.array([found_counts.get(node, 0) for node in self.true_links])
        return (
            float(min(1, actual.sum() / expected.sum(), (actual / expected).mean())),
            probe_recall,
        )


def prepare_audit(
    nodes: DataFrame, cosine: float, sample: int, num_probes: int
) -> RecallAudit:
    """Compute exact link counts for ``sample`` nodes and generate probes for ``num_probes`` more."""
    sampled_ids = broadcast(
        nodes.orderBy("digest").select("node").limit(sample + num_probes)
    )
    sampled = (
        nodes.join(sampled_ids, "node").select("node", "vector", "digest.low").toArrow()
    )
    sampled = sampled.sort_by("low")
    probe_table = _generate_probes(
        sampled.slice(max(0, len(sampled) - num_probes)), cosine
    )
    vector_expr = (
        f"CAST(vector AS {nodes.schema['vector'].dataType.simpleString()}) AS vector"
    )
    probes = nodes.sparkSession.createDataFrame(probe_table, _PROBES_SCHEMA).selectExpr(
        "node", vector_expr
    )
    probes = probes.selectExpr(
        "*", DIGEST, "0L AS copies", "bigint(NULL) AS first_id"
    ).coalesce(1)
    return RecallAudit(
        _true_links(nodes, sampled.slice(0, sample), cosine),
        materialize(probes),
        len(probe_table),
    )


def _generate_probes(sources: pa.Table, cosine: float) -> pa.Table:
    schema = arrow_schema(_PROBES_SCHEMA)
    probe_cosine = cosine + PROBE_MARGIN * (1 - cosine)
    probes = [schema.empty_table()]
    for dim, group in group_by_dimension(sources):
        if dim > 1:
            unit_vectors = to_unit_matrix(group)
            seed = abs(group["low"][0].as_py())
            orthogonal = np.random.default_rng(seed).normal(size=unit_vectors.shape)
            orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(
                axis=1, keepdims=True
            )
            orthogonal *= np.sqrt(1 - probe_cosine**2) / np.linalg.norm(
                orthogonal, axis=1, keepdims=True
            )
            vectors = to_list_array(
                (probe_cosine * unit_vectors + orthogonal).ravel(),
                np.full(len(group), dim),
            )
            probes.append(
                pa.table([-1 - group["node"].to_numpy(), vectors], schema=schema)
            )
    return pa.concat_tables(probes)


def _true_links(nodes: DataFrame, sample: pa.Table, cosine: float) -> dict[int, int]:
    sample_broadcast = nodes.sparkSession.sparkContext.broadcast(
        {
            dim: (group["node"].to_numpy(), to_unit_matrix(group))
            for dim, group in group_by_dimension(sample)
        }
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_dim = {
            dim: np.zeros(len(ids), np.int64)
            for dim, (ids, _) in sample_broadcast.value.items()
        }
        for dim, chunk in chunks(batches):
            if dim in counts_by_dim:
                ids, unit_vectors = sample_broadcast.value[dim]
                not_self = chunk["node"].to_numpy()[:, None] != ids
                counts_by_dim[dim] += (
                    (to_unit_matrix(chunk) @ unit_vectors.T >= cosine) & not_self
                ).sum(axis=0)
        for dim, counts in counts_by_dim.items():
            yield pa.record_batch(
                {"node": sample_broadcast.value[dim][0], "links": counts}
            )

    partial_counts = nodes.select("node", "vector").mapInArrow(
        count_links, "node long, links long"
    )
    link_counts = dict(
        partial_counts.filter("links > 0").groupBy("node").sum("links").collect()
    )
    sample_broadcast.destroy()
    return link_counts
