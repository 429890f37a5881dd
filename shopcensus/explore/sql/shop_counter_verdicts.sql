SELECT shop_id, verdict, count(*) AS scrapes FROM counter_reconcile GROUP BY ALL
