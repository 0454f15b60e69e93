"""Top-k inner product search between two tables of vectors, without a cross join.

``cells`` partitions the candidates into cells of similar vectors and computes each cell's bounds.
``top_matches`` routes queries to the cells that could contain a match and merges the results.
``kernel`` and ``tiles`` implement the matrix operations that run inside a task.
``index`` trades some recall for speed when vectors have too many labels for effective pruning.
"""

from forkcast.operators.search.index import indexed_neighbours
from forkcast.operators.search.scoring import Scoring, Term
from forkcast.operators.search.top_matches import top_matches

__all__ = ["Scoring", "Term", "indexed_neighbours", "top_matches"]
