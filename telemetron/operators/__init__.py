"""``DataFrame -> DataFrame`` operators: conversion, labels, progress folds, reports, export.

Beside some operators sits ``<query>.sql``: portable SQL stating the same
result over the telemetry tables, used by the tests as an independent check.
"""
