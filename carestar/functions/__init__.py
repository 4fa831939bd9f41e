"""Column expressions shared by the staging, dimension, fact and report stages."""

from carestar.functions.expressions import *
