-- uses: chosen_batches=discover_batches, filed_facts
SELECT * FROM filed_facts
