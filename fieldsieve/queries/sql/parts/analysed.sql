-- The described `fields`, classified by the fine model and graded.
WITH model AS ${fine_model}, labelled AS ${classified} FROM ${graded}
