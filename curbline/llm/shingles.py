"""Build weighted sets of word shingles and compute their exact similarity within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.arrays import concat_ranges, run_offsets, splitmix64, is_run_start
from curbline.llm.batches import EncodedWords
from curbline.llm.darts import WeightedSets


def build_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Return each text's lowercased shingles of ``width`` words, weighted by frequency.

    A text with fewer than ``width`` words, including an empty one, becomes a single shingle.
    """
    words = EncodedWords.of(pc.utf8_lower(texts))
    starts, hashes = words.windows(width)

    short_texts = np.flatnonzero(words.counts < width)
    word_indices = concat_ranges(
        run_offsets(words.counts)[short_texts], words.counts[short_texts]
    )
    positional_hashes = splitmix64(
        words.hashes[word_indices]
        + concat_ranges(0, words.counts[short_texts]).view(np.uint64)
    )
    text_hashes = np.zeros(len(texts), np.uint64)
    np.add.at(text_hashes, words.owner[word_indices], positional_hashes)

    hashes = np.concatenate([hashes, text_hashes[short_texts]])
    text_indices = np.concatenate([words.owner[starts], short_texts])
    hash_order = np.argsort(hashes)
    order = hash_order[
        np.sort(text_indices[hash_order] << 32 | np.arange(len(text_indices)))
        & 0xFFFFFFFF
    ]
    hashes = hashes[order]
    text_indices = text_indices[order]
    run_starts = np.flatnonzero(is_run_start(hashes) | is_run_start(text_indices))
    sizes = np.bincount(text_indices[run_starts], minlength=len(texts))
    return WeightedSets(
        hashes[run_starts], np.diff(run_starts, append=len(hashes)), sizes
    )


def find_spanning_edges(
    sets: WeightedSets, components: np.ndarray, is_query: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return enough edges to connect each set flagged in ``is_query`` to all sets similar to it.

    Similarity is the exact weighted Jaccard index over integer weights. Sets with the same label
    in ``components`` are already connected, so there are fewer edges than components.
    """
    # Expand each unit of weight into its own element, reducing weighted Jaccard to plain Jaccard.
    set_indices = np.repeat(sets.owner, sets.weights)
    elements = np.repeat(sets.elements, sets.weights) + concat_ranges(
        0, sets.weights
    ).view(np.uint64)
    element_ids = pa.array(elements).dictionary_encode().indices.to_numpy()
    set_sizes = np.bincount(set_indices)
    offsets = run_offsets(set_sizes)
    in_query = np.zeros(len(elements), np.uint8)

    components, edges = components.copy(), []
    for query in np.flatnonzero(is_query):
        if (components == components[query]).all():
            break
        query_elements = element_ids[offsets[query] : offsets[query + 1]]
        in_query[query_elements] = 1
        intersection_sizes = np.add.reduceat(
            in_query.take(element_ids), offsets[:-1], dtype=np.int32
        )
        in_query[query_elements] = 0
        is_similar = (
            intersection_sizes / (set_sizes + set_sizes[query] - intersection_sizes)
            >= threshold
        )
        matches = np.flatnonzero(is_similar & (components != components[query]))
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(query, neighbor) for neighbor in matches[first_indices]]
        components[np.isin(components, matched_components)] = components[query]
    return edges
