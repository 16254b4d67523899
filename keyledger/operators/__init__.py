"""DataFrame operators: columns, joins, ordering, key checks, delta-log reports and upserts."""
