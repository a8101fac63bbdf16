"""Trees as balanced parentheses, searched through blocks of running depth."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class BalancedParentheses:
    """A forest written as one opening and one closing parenthesis a node,
    children between those of their parent.

    The excess after a position is the number of parentheses open there. A
    binary tree over blocks of 64 positions keeps the smallest excess below
    each of its nodes, so a closing parenthesis is found in a number of steps
    that grows with the logarithm of the tree, for all nodes at once.
    """

    def __init__(self, is_open: np.ndarray):
        self.opens = np.flatnonzero(is_open)
        excess = np.cumsum(np.where(is_open, 1, -1), dtype=np.int32)
        n_blocks = 1 << max(0, (-(-len(excess) // BLOCK) - 1).bit_length())
        self.excess = np.full((n_blocks, BLOCK), np.iinfo(np.int32).max, np.int32)
        self.excess.reshape(-1)[:len(excess)] = excess
        # Node 1 is the root, the blocks are the leaves.
        self.lowest = np.concatenate([np.zeros(n_blocks, np.int32), self.excess.min(axis=1)])
        for i in range(n_blocks.bit_length() - 2, -1, -1):
            low = self.lowest[2 << i:4 << i].reshape(-1, 2)
            self.lowest[1 << i:2 << i] = low.min(axis=1)

    def _first_in_block(self, block: np.ndarray, after: np.ndarray, target: np.ndarray) -> np.ndarray:
        """First place beyond ``after`` in each block with an excess of at most
        ``target``, or -1."""
        hit = (self.excess[block] <= target[:, None]) & (np.arange(BLOCK) > after[:, None])
        return np.where(hit.any(axis=1), hit.argmax(axis=1), -1)

    def find_close(self, opens: np.ndarray, chunk: int = 1 << 16) -> np.ndarray:
        """Position of the parenthesis that closes each opening one."""
        return np.concatenate([self._find_close(opens[i:i + chunk]) for i in range(0, len(opens), chunk)]
                              or [np.zeros(0, np.int64)])

    def _find_close(self, opens: np.ndarray) -> np.ndarray:
        block, place = np.divmod(opens, BLOCK)
        target = self.excess[block, place] - 1
        found = self._first_in_block(block, place, target)
        far = np.flatnonzero(found < 0)
        node, goal = block[far] + len(self.excess), target[far]
        # Up to the first subtree to the right that gets low enough, then down its left-most such branch.
        up = np.ones(len(far), bool)
        while up.any():
            right = up & (node % 2 == 0)
            right[right] = self.lowest[node[right] + 1] <= goal[right]
            node[right] += 1
            up &= ~right
            node[up] //= 2
        while (down := node < len(self.excess)).any():
            left = 2 * node[down]
            node[down] = left + (self.lowest[left] > goal[down])
        block[far] = node - len(self.excess)
        found[far] = self._first_in_block(block[far], np.full(len(far), -1), goal)
        return block * BLOCK + found
