"""Operations on text corpora for language-model training data.

Each module holds one operation as DataFrame -> DataFrame functions;
``queries`` applies them to a folder of tables.
"""
