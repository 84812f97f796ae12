"""DataFrame operators over block collections and their graphs.

The operators share these DataFrame schemas:

assignments      block_id, entity_id; no nulls or duplicates
blocks           block_id, entity_ids
postings         assignments with their block's cardinality and, if computed, block_size
entity index     entity_id, blocks: array of (block_id, cardinality)
enriched blocks  block_id, members: array of entity index rows
comparisons      block_id, entity_a, entity_b; a pair always has entity_a < entity_b
edges            entity_a, entity_b and the weight columns of ``functions.weights``
directed edges   node_id, neighbor_id and the same weight columns
neighbors        directed edges with their 1-based rank per node
"""
