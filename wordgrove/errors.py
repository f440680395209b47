"""Exceptions that callers can handle."""


class WordgroveError(Exception):
    """Base class for all wordgrove errors."""


class InvalidSettingError(WordgroveError, ValueError):
    """A parameter is out of range, or a required setting is missing."""


class EmptyVocabularyError(WordgroveError):
    """No term meets the minimum document frequency."""

    def __init__(self, min_df: float) -> None:
        super().__init__(
            f"the vocabulary is empty: no term reaches min_df={min_df}; lower it or add rows"
        )


class InsufficientTrainingDataError(WordgroveError):
    """The training set is empty or has no discriminative terms."""


class MissingModelError(WordgroveError):
    """A saved classifier, feature model or vocabulary is absent or incomplete."""


class SizeLimitExceededError(WordgroveError):
    """Data that must fit in a single process exceeds its size limit."""
