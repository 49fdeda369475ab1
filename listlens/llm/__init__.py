"""Building language-model training text from web pages, documents and conversations."""
