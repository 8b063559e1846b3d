"""Operations of a training-data pipeline: quality, deduplication, mixing, tokens, search, archives, chat.

Nothing else in the library imports this subpackage.
"""
