SELECT country_region, trunc(COLUMNS('total_.*'))::BIGINT FROM country_totals
