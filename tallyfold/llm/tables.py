"""Schemas of the corpus tables."""

from tallyfold.sources.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})
