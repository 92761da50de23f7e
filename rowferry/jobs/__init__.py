"""Jobs that run operators against databases and write reports and failure logs.

Metadata columns that a job returns alongside table data are prefixed with an underscore. Table
columns never start with one, so the names cannot collide.
"""
