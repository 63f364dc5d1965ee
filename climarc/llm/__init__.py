"""Operators for preparing language-model training text: near-duplicate and
repeat removal, classifiers, archives, licences, mixing and tokenizing."""
