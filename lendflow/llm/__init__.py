"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``lendflow.llm.queries``
applies them to the ``documents`` and ``pages`` tables of a folder. Nothing else in the library
imports this subpackage.
"""
