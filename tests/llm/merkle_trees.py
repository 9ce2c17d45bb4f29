"""Pure-Python reference Merkle tree implementation for verifying the manifest."""

import hashlib
from collections import defaultdict


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_tree(leaves, arity):
    """Return the root hash and each leaf's inclusion proof (left and right siblings per level)."""
    nodes, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            before = "".join(groups[group_index][:offset])
            after = "".join(groups[group_index][offset + 1 :])
            proof.append({"before": before, "after": after})
        nodes, leaves_per_node = [
            sha256_hex(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def build_reference_manifest(rows, arity):
    """Yield (row, position, leaf, subroot, root, proof) for each document."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(*row))
    ):
        rows_by_source[row[3]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree([hash_leaf(*row) for row in rows_by_source[source]], arity)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for source, (subroot, proofs), subroot_proof in zip(
        sources, subtrees, subroot_proofs, strict=True
    ):
        for position, (row, proof) in enumerate(
            zip(rows_by_source[source], proofs, strict=True)
        ):
            yield row, position, hash_leaf(*row), subroot, root, proof + subroot_proof
