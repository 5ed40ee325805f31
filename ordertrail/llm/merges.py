"""Byte-pair merge rules and the test whether two tokens may stand side by side."""

from __future__ import annotations

from typing import Generic, TypeVar

Symbol = TypeVar("Symbol", str, bytes)


class MergeRules(Generic[Symbol]):
    """Ranked merges of neighbouring symbols; the lowest rank merges first, ties from the left.

    Merging only looks at neighbours.  A token sequence is therefore the
    encoding of its text exactly when every two neighbouring tokens are the
    encoding of their joined text, and the encoding of a text's prefix that ends
    at a token border is a prefix of the text's encoding.  Encoders can so
    extend prefixes token by token instead of replaying all merges.
    """

    MEMORY = 2_000_000

    def __init__(self, ranks: dict[tuple[Symbol, Symbol], int]):
        self.ranks = ranks
        self.known: dict[tuple[Symbol, Symbol], bool] = {}

    def apply(self, text: Symbol) -> list[Symbol]:
        """The encoding of a short text by plain merging."""
        parts = [text[i:i + 1] for i in range(len(text))]
        rank = self.ranks.get
        none = float("inf")
        while len(parts) > 1:
            found = [rank(pair, none) for pair in zip(parts, parts[1:])]
            best = min(found)
            if best == none:
                break
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: Symbol, right: Symbol) -> bool:
        """Whether ``left`` then ``right`` is the encoding of their joined text.

        ``left`` is empty at the start of a text.
        """
        pair = (left, right)
        fit = self.known.get(pair)
        if fit is None:
            if len(self.known) > self.MEMORY:
                self.known.clear()
            fit = self.known[pair] = self.apply(left + right) == ([left, right] if left else [right])
        return fit


class OrderedMerges(MergeRules[Symbol]):
    """Merge rules as trainers write them: one merge forms each token, after those that form its parts.

    Such merges happen in the order of their ranks, so whether two tokens may stand side
    by side follows from the merges along their common border alone.
    """

    def __init__(self, ranks: dict[tuple[Symbol, Symbol], int]):
        super().__init__(ranks)
        self.formed = {left + right: (rank, left, right) for (left, right), rank in ranks.items()}
        self._whole: dict[Symbol, bool] = {}

    @staticmethod
    def are(ranks: dict[tuple[Symbol, Symbol], int]) -> bool:
        """Whether the merges have such an order."""
        rank = {left + right: r for (left, right), r in ranks.items()}
        return len(rank) == len(ranks) and all(rank.get(part, -1) < r for pair, r in ranks.items() for part in pair)

    def is_whole(self, token: Symbol) -> bool:
        """Whether the token's own text is encoded as this token."""
        if token not in self._whole:
            self._whole[token] = self.apply(token) == [token]
        return self._whole[token]

    def fits(self, left: Symbol, right: Symbol) -> bool:
        """As above; ``left`` has passed this test as a right token before, or is empty."""
        pair = (left, right)
        fit = self.known.get(pair)
        if fit is None:
            if len(self.known) > self.MEMORY:
                self.known.clear()
            fit = self.known[pair] = self.is_whole(right) and not (left and self._merge_across(left, right))
        return fit

    def _merge_across(self, left: Symbol, right: Symbol) -> bool:
        """Whether some merge joins the end of ``left`` with the start of ``right``.

        The merges that formed both are undone, latest first.  What then stands at the
        border would have merged if its rank came before the merge just undone on
        either side; of equal ranks, the one further left comes first.
        """
        rank, formed = self.ranks.get, self.formed.get
        never = len(self.ranks) + 1
        left_taken = right_taken = never
        single = (-1, left, right)
        left_made, right_made = formed(left, single), formed(right, single)
        while True:
            across = rank((left, right), never)
            if across < left_taken and across <= right_taken and across != never:
                return True
            if left_made[0] > right_made[0]:
                left_taken, _, left = left_made
                left_made = formed(left, single)
            elif right_made[0] >= 0:
                right_taken, right, _ = right_made
                right_made = formed(right, single)
            else:
                return False
