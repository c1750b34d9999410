"""Reference Merkle tree implementation that holds each level in an in-memory list."""

import hashlib
from collections import defaultdict


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_and_proofs(nodes, arity):
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % arity
            proof.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + arity]))
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        indices = [index // arity for index in indices]
    return nodes[0], proofs


def compute_root_from_proof(node, proof):
    for left, right in proof:
        node = digest(left, node, right)
    return node


def reference_manifest(rows, arity):
    """Map each distinct (doc_id, source, lang, n_chars, text) row to its leaf hash, subroot, root and proof."""
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        compute_root_and_proofs([leaf(row) for row in rows_by_source[source]], arity)
        for source in sources
    ]
    root, subroot_proofs = compute_root_and_proofs(
        [subroot for subroot, _ in subtrees], arity
    )
    manifest = {}
    for source, (subroot, proofs), subroot_proof in zip(
        sources, subtrees, subroot_proofs
    ):
        for row, proof in zip(rows_by_source[source], proofs):
            manifest.setdefault(row, (leaf(row), subroot, root, proof + subroot_proof))
    return manifest
