"""Compositions of operators: the open-shipment view, a poll, the replay, sending the report."""
