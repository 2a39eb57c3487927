"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

Each operator reads only the columns listed in its docstring and ignores the rest. Nothing else in nearlab imports this
package.
"""
