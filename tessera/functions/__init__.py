"""Scalar Column functions. Every function returns a ``Column`` built from built-in
expressions, so it stays inside whole-stage code generation."""

from tessera.functions.columns import *
