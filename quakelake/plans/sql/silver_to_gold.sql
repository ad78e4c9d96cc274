{gold_after_start}
