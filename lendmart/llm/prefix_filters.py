"""Set similarity join of a tile's probe sets against its indexed sets, using prefix filtering and exact verification.

If two sets have the minimum overlap required by the threshold, their prefixes share a token under any global token
ordering. Candidates are generated from prefixes in frequency order, and must also share a prefix token under each
of several pseudo-random orderings before their exact overlap is computed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendmart.llm import arrays


class _TokenSets(NamedTuple):
    """Sets of token ids, stored as a flat array with per-set offsets."""

    tokens: np.ndarray
    offsets: np.ndarray

    def overlaps(
        self, probe: int, candidates: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Count the tokens ``probe`` shares with each candidate. ``scratch`` must be all false, and is restored."""
        probe_tokens = self.tokens[self.offsets[probe] : self.offsets[probe + 1]]
        lengths = self.offsets[candidates + 1] - self.offsets[candidates]
        scratch[probe_tokens] = True
        is_shared = scratch[
            self.tokens[arrays.concat_ranges(self.offsets[candidates], lengths)]
        ]
        scratch[probe_tokens] = False
        return np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )


def min_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Return the minimum overlap a set of ``size`` tokens needs to reach a Jaccard similarity of ``percent``."""
    return (size * percent + 99) // 100


def find_spanning_edges(sets: pa.Table, percent: int, random_orders: int) -> pa.Table:
    """Return at most one edge per node, preserving the connected components of the probe-to-indexed matches.

    ``sets`` has ``node``, ``size``, ``is_resident`` (true for indexed sets) and ``tokens``, which lists only tokens
    that also occur in another set, rarest first. The omitted tokens are treated as sorting first under every ordering.
    Pairs already in the same component are not compared.
    """
    nodes, sizes, is_indexed = (
        sets[name].to_numpy() for name in ("node", "size", "is_resident")
    )
    hashes, offsets = arrays.from_lists(sets["tokens"])
    vocabulary, tokens = np.unique(hashes, return_inverse=True)
    set_ids = arrays.offsets_to_row_indices(offsets)
    remaining = offsets[set_ids + 1] - np.arange(len(tokens))
    in_prefix = remaining >= min_overlap(sizes, percent)[set_ids]
    prefix_offsets = np.searchsorted(set_ids[in_prefix], np.arange(len(offsets)))
    full_sets = _TokenSets(tokens, offsets)
    scratch = np.zeros(len(vocabulary), bool)
    filters = [
        _TokenSets(
            tokens[np.lexsort((arrays.mix64(hashes ^ seed), set_ids))][in_prefix],
            prefix_offsets,
        )
        for seed in range(random_orders)
    ]

    # Positional filter: a pair's overlap cannot exceed either set's suffix starting at their first shared token.
    tokens, set_ids = tokens[in_prefix], set_ids[in_prefix]
    max_match_size = remaining[in_prefix] * (100 + percent) // percent - sizes[set_ids]
    postings = np.flatnonzero(is_indexed[set_ids])
    postings = postings[np.argsort(tokens[postings], kind="stable")]
    starts, stops = (
        np.searchsorted(tokens[postings], tokens, side) for side in ("left", "right")
    )

    components = nodes.copy()
    for probe in np.flatnonzero(~is_indexed):
        prefix = slice(prefix_offsets[probe], prefix_offsets[probe + 1])
        hits = postings[
            arrays.concat_ranges(starts[prefix], stops[prefix] - starts[prefix])
        ]
        is_candidate = sizes[set_ids[hits]] <= np.repeat(
            max_match_size[prefix], stops[prefix] - starts[prefix]
        )
        is_candidate &= sizes[probe] <= max_match_size[hits]
        candidates = np.flatnonzero(np.bincount(set_ids[hits[is_candidate]]))
        batch_size = 4
        while len(
            candidates := candidates[components[candidates] != components[probe]]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
            for prefix_filter in filters:
                batch = batch[prefix_filter.overlaps(probe, batch, scratch) > 0]
            overlaps = full_sets.overlaps(probe, batch, scratch)
            matches = batch[
                100 * overlaps >= percent * (sizes[probe] + sizes[batch] - overlaps)
            ]
            if len(matches):
                to_merge = components[[probe, *matches]]
                components[np.isin(components, to_merge)] = to_merge.min()
    return pa.table(
        {
            "source": nodes[components != nodes],
            "target": components[components != nodes],
        }
    )
