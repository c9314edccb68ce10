"""Named jobs. Each takes a session and the folder holding the tables.

Jobs read only what they need with declared schemas, run one Spark plan, and
write their sinks under ``careops.session.output_root`` when they have any.
"""
