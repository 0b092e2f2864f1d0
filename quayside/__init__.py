"""quayside: a port-traffic and weather lake, warehouse and dashboard engine on Spark.

Landed rows, topic messages, saved feed responses, scraped pages, history files and file
drops are cleaned into deduplicated zones, loaded into an insert-only star schema and
answered with DataFrame jobs.
"""
