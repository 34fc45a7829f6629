-- uses: chosen_batches=valid_batches, filed_facts
SELECT * FROM filed_facts
