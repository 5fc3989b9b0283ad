"""DataFrame operators of the chat jobs; each works on batch and, where noted, streaming input."""
