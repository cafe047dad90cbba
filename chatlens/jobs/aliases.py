"""Persistent alias mapping. It can reverse pseudonymization, so it is stored in its own directory, apart from reports."""

from dataclasses import replace

from pyspark.sql import DataFrame

from chatlens.operators.history import History
from chatlens.operators.pseudonyms import (
    map_slots_to_aliases,
    assign_aliases,
    pseudonymize_history,
    build_word_pool,
)
from chatlens.schemas import Table
from chatlens.sources.archive import Archive

ALIASES = Table(
    "aliases",
    {"kind": "string", "original": "string", "anonymized": "string", "slot": "bigint"},
    key=("kind", "original"),
)


class AliasVault:
    """Append-only alias mapping stored at ``path``. Keep ``salt`` secret: it can be used to rebuild the mapping."""

    def __init__(self, path: str, words: DataFrame, salt: str):
        self._store = Archive(words.sparkSession, path)
        self._pool = build_word_pool(words)
        self._salt = salt
        # Slots index into a specific word pool. With a different pool, new aliases could collide with existing ones.
        if (
            self._store.version
            and not self.aliases()
            .subtract(map_slots_to_aliases(self.aliases(), self._pool))
            .isEmpty()
        ):
            raise ValueError(
                f"the aliases in {self._store.path} were drawn from another word pool"
            )

    def aliases(self) -> DataFrame:
        """Return the stored alias mapping."""
        return self._store.read(ALIASES)

    def extend(self, originals: DataFrame) -> DataFrame:
        """Assign the next available aliases to unmapped values and return the full mapping."""
        first_slot = 0
        if self._store.version:
            originals = originals.distinct().join(
                self.aliases(), list(ALIASES.key), "left_anti"
            )
            first_slot = self.aliases().selectExpr("count(slot)").first()[0]
        new_aliases = assign_aliases(originals, self._pool, self._salt, first_slot)
        self._store.commit(append={ALIASES: new_aliases})
        return self.aliases()

    def hide(self, history: History) -> History:
        """Pseudonymize the history using the stored aliases.

        Chats and authors are materialized so that Spark has size statistics when joining them to messages.
        """
        pseudonymized = pseudonymize_history(history, self.aliases())
        chats, authors = self._store.scratch.materialize_all(
            pseudonymized.chats, pseudonymized.authors
        )
        return replace(pseudonymized, chats=chats, authors=authors)
