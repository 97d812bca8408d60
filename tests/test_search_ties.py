"""Equal review vectors rank by id, wherever they lie in a block."""

import numpy as np
import pandas as pd

from marketlens.operators.vectors import _topk_block


def test_equal_vectors_rank_by_id():
    rng = np.random.default_rng(3)
    same = rng.standard_normal(384)
    for size in (7, 50, 333):
        vectors = [same if i % 3 == 0 else rng.standard_normal(384) for i in range(size)]
        order = rng.permutation(size)
        reviews = pd.DataFrame({"cid": [f"r{i:04d}" for i in order], "vec": [vectors[i] for i in order]})
        questions = pd.DataFrame({"qid": [f"q{i}" for i in range(60)],
                                  "vec": [same + 0.5 * rng.standard_normal(384) for _ in range(60)]})
        hits = _topk_block(3)(questions, reviews)
        assert all(list(own) == ["r0000", "r0003", "r0006"] for _, own in hits.groupby("qid")["cid"])
